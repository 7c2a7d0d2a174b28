"""Test the containment search against a brute-force comparison of every benchmark item with every document."""

import re
from collections import Counter

import pytest

from levybook.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import documents, replace_random_words, generate_prose

BENCHMARK_ITEMS = [
    *enumerate(
        generate_prose(size, size) for size in (3, 5, 6, 9, 14, 24, 54, 104, 400)
    ),
    (20, None),
    (21, "?!"),
]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_overlaps(rows, items):
    item_shingles = [
        (item_id, shingles(text)) for item_id, text in items if shingles(text)
    ]
    doc_shingles = ((doc_id, shingles(text)) for doc_id, text in rows)
    overlaps = (
        (doc_id, item_id, len(doc & item) / len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
    )
    return {overlap for overlap in overlaps if overlap[2] >= 0.8}


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_matches_brute_force_for_exact_edited_and_truncated_items_at_every_offset(
    spark,
):
    texts = [
        None,
        "",
        "?!",
        BENCHMARK_ITEMS[0][1],
        f"{generate_prose(1, 50_000)} {BENCHMARK_ITEMS[4][1]}",
    ]
    for _, item in BENCHMARK_ITEMS[:9]:
        words = item.split()
        variants = [item, replace_random_words(item, 1, 1), "!!\n".join(words).title()]
        variants += [" ".join(words[:-num_dropped]) for num_dropped in (2, 3, 10, 11)]
        texts += [
            f"{generate_prose(1000 + offset, offset)} {variant} {generate_prose(2000 + offset, 30)}"
            for variant in variants
            for offset in range(9)
        ]
    rows = [*enumerate(texts), (None, texts[4]), (4, texts[4])]
    items = [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[4], (None, BENCHMARK_ITEMS[4][1])]
    matches = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert Counter(map(tuple, matches)) == Counter(brute_force_overlaps(rows, items))
    assert 0.8 in {row.containment for row in matches}


def test_reports_each_item_once_when_document_contains_benchmark_twice(spark):
    items = [(item_id, generate_prose(5000 + item_id, 30)) for item_id in range(3000)]
    contaminated_text = "\n".join(text for _, text in items * 2)
    matches = find_contamination(
        documents(spark, [(1, contaminated_text), (2, generate_prose(1, 500))]),
        benchmark(spark, items),
    ).collect()
    assert sorted(map(tuple, matches)) == [(1, item_id, 1.0) for item_id, _ in items]


def test_drops_only_contaminated_rows(spark):
    contaminated_text = f"{generate_prose(1, 20)} {BENCHMARK_ITEMS[5][1]}"
    clean_rows = [
        (1, generate_prose(1, 20)),
        (None, "no id"),
        (2, None),
        (3, "twice"),
        (3, "twice"),
    ]
    df = documents(
        spark,
        [
            *clean_rows,
            (1, contaminated_text),
            (None, contaminated_text),
            (4, contaminated_text),
            (4, contaminated_text),
        ],
    )
    decontaminated_df = drop_contaminated(df, benchmark(spark, BENCHMARK_ITEMS))
    assert decontaminated_df.columns == df.columns
    assert Counter(
        (row.doc_id, row.text) for row in decontaminated_df.collect()
    ) == Counter(clean_rows)


@pytest.mark.parametrize("rows, items", [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])])
def test_empty_input_returns_no_matches(spark, rows, items):
    assert (
        find_contamination(documents(spark, rows), benchmark(spark, items)).collect()
        == []
    )
