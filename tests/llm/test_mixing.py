"""Test the data mix against hand-computed targets, and the packed blocks against their source texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from levybook.llm.mixing import (
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
    plan_mix,
    compute_document_usage,
)
from tests.llm.texts import documents

# In code point order, the sources have weights 5, 2, 1, 5 and 2. Of the 10,000 words, "B" is capped at 300 and "z" at 0.
# That would raise the target of "a" to 3,880, but it is capped at 3,000; the other 6,700 are split 1:2 between "b" and null.
DOC_SIZES_BY_SOURCE = {
    "B": [60, 40],
    "a": [25] * 40,
    "b": [4000, *[30] * 50],
    "z": [0],
    None: [17] * 200,
}
TARGETS = {"B": 300, "a": 3000, "b": 6700 / 3, "z": 0, None: 13400 / 3}
SOURCES = [source for source, sizes in DOC_SIZES_BY_SOURCE.items() for _ in sizes]
ROWS = [
    (doc_id, "\n ".join(f"{doc_id}:{i}" for i in range(size)) or None)
    for doc_id, size in enumerate(
        size for sizes in DOC_SIZES_BY_SOURCE.values() for size in sizes
    )
]
OPTIONS = {"block_words": 16, "shard_blocks": 100}


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, ROWS, SOURCES)


@pytest.fixture(scope="module")
def mix(corpus):
    return plan_mix(corpus, (5, 2, 1), **OPTIONS)


def test_sources_meet_targets_and_documents_are_used_at_most_three_times(mix):
    rows = compute_document_usage(mix).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(ROWS)))
    for row in rows:
        assert (row.source_size, row.target) == (
            sum(DOC_SIZES_BY_SOURCE[row.source]),
            pytest.approx(TARGETS[row.source]),
        )
        assert row.taken <= 3 * row.size
    for source, target in TARGETS.items():
        assert sum(row.taken for row in rows if row.source == source) == round(target)


def test_blocks_are_full_and_shards_follow_source_weights(corpus, mix):
    blocks = build_mixed_blocks(corpus, mix).collect()
    assert sorted(block.shard * 100 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(len(block.words) for block in blocks) == 16
        and sum(len(block.words) < 16 for block in blocks) <= 10
    )
    counts_per_shard = [
        sum(block.source == "a" for block in blocks if block.shard == shard)
        for shard in range(6)
    ]
    assert len(set(counts_per_shard)) > 1 and all(
        15 <= count <= 45 for count in counts_per_shard
    )
    for source, repeats in {"a": {3}, "b": {1}, None: {1, 2}}.items():
        assert (
            set(
                Counter(
                    word
                    for block in blocks
                    if block.source == source
                    for word in block.words
                ).values()
            )
            == repeats
        )


def test_mixed_documents_contain_same_words_as_blocks(corpus, mix):
    mixed_df = build_mixed_documents(corpus, mix)
    rows = mixed_df.collect()
    assert mixed_df.dtypes == corpus.dtypes and all(
        row.n_chars == len(row.text) and row.cut == "extra" for row in rows
    )
    block_word_counts = Counter(
        word
        for block in build_mixed_blocks(corpus, mix).collect()
        for word in block.words
    )
    assert (
        Counter(word for row in rows for word in row.text.split()) == block_word_counts
    )
    assert [row.text for row in rows if row.doc_id == 0] == [ROWS[0][1]] * 3


def test_mix_is_deterministic_after_repartitioning(corpus, mix):
    repartitioned_mix = plan_mix(corpus.repartition(5, "text"), (5, 2, 1), **OPTIONS)
    assert Counter(repartitioned_mix.spans.drop("row_no").collect()) == Counter(
        mix.spans.drop("row_no").collect()
    )


def test_named_weights_with_duplicate_rows_and_null_ids(spark):
    corpus = documents(
        spark, [(1, "a b"), (1, "a b"), (None, "c d"), (1, "a b"), (2, "")], "xxxyx"
    )
    mix = plan_mix(corpus, {"x": 1}, share=1.5)
    assert sorted(row.taken for row in compute_document_usage(mix).collect()) == [
        0,
        0,
        4,
        4,
        4,
    ]
    row_counts = Counter(
        map(
            tuple,
            build_mixed_documents(corpus, mix)
            .select("doc_id", "text", "source")
            .collect(),
        )
    )
    assert row_counts == {(1, "a b", "x"): 4, (None, "c d", "x"): 2}


def test_empty_input_returns_empty_mix(spark):
    assert compute_document_usage(plan_mix(documents(spark, []), (1,))).collect() == []


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_index_permutations_are_one_to_one(spark, size):
    permuted = [
        row[0]
        for row in spark.range(size)
        .select(permute_index(F.col("id"), F.lit(size), F.lit(7)))
        .collect()
    ]
    assert sorted(permuted) == list(range(size)) and (
        size < 3 or permuted != sorted(permuted)
    )
