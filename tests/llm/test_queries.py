"""Tests for the corpus queries and pipeline on generated tables, checked against SQL or brute-force references."""

import html
import re
from collections import Counter
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from levybook.llm import queries
from levybook.llm.scratch import scratch
from levybook.llm.tokenizer import build_encoding, read_ranks
from tests.llm import (
    test_decontamination,
    test_packing,
    test_quality,
    test_repeats,
    test_secret_scan,
)
from tests.llm.texts import documents, replace_random_words, generate_prose


def read_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(generated_dir):
    return read_rows(generated_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.largest_inner_products,
            queries.LARGEST_INNER_PRODUCTS_SQL,
            id="inner products",
        ),
        pytest.param(
            queries.near_duplicate_groups,
            queries.NEAR_DUPLICATE_GROUPS_SQL,
            id="near duplicates",
        ),
    ],
)
def test_query_matches_reference_sql(spark, generated_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{generated_dir}/{table}.parquet").create_view(table)
        assert sorted(map(tuple, query(spark, generated_dir).collect())) == sorted(
            conn.sql(statement).fetchall()
        )


def test_repeated_passages(spark, generated_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in test_repeats.brute_force_repeats(
            texts, 200
        )
    ]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, generated_dir).collect())
    ) == sorted(expected)


def test_pseudonymization_replaces_all_pii_and_preserves_other_text(
    spark, generated_dir, texts
):
    with pytest.warns(UserWarning, match=queries.PSEUDONYM_KEY_SETTING):
        pseudonymized = {
            row.doc_id: row.text
            for row in queries.pseudonymized_documents(spark, generated_dir).collect()
        }
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    for doc_id, text in texts:
        assert not set(pii_pattern.findall(text)) & set(
            pii_pattern.findall(pseudonymized[doc_id])
        )
        assert pii_pattern.sub("", text) == pii_pattern.sub("", pseudonymized[doc_id])


def test_page_articles(spark, generated_dir):
    actual = {
        row.page_id: row.text
        for row in queries.page_articles(spark, generated_dir).collect()
    }
    for page_id, page in read_rows(generated_dir, "pages", "page_id", "html"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        assert actual[page_id] == "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )


def test_quality_scores_on_held_out_labels(spark, generated_dir):
    labels = dict(read_rows(generated_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, generated_dir).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert len(is_correct) > 50 and sum(is_correct) >= 0.97 * len(is_correct)


def test_benchmark_leaks(spark, generated_dir, texts):
    expected = test_decontamination.brute_force_overlaps(
        texts, read_rows(generated_dir, "benchmark", "item_id", "text")
    )
    assert (
        expected
        and set(map(tuple, queries.benchmark_leaks(spark, generated_dir).collect()))
        == expected
    )


def test_secret_findings(spark, generated_dir, texts):
    actual = {
        row.doc_id: tuple(row)[1:]
        for row in queries.secret_findings(spark, generated_dir).collect()
    }
    for doc_id, text in texts:
        spans = test_secret_scan.reference_scan(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = sha256(serialized_spans.encode()).hexdigest()
        assert actual[doc_id] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized_spans,
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_prose(-1000, 20)
    clean_rows = [(doc_id, generate_prose(doc_id, 100)) for doc_id in range(1, 71)]
    low_quality_rows = [
        (doc_id, test_quality.junk(doc_id)) for doc_id in range(100, 160)
    ]
    injected_rows = [
        (200, clean_rows[0][1]),
        (201, replace_random_words(clean_rows[1][1], 1, 1)),
        (202, f"{generate_prose(202, 80)} {benchmark_text}"),
    ]
    injected_rows += [clean_rows[2], (203, None)]
    sources = (
        ["rare"] * 10
        + [None] * 60
        + ["rare"] * (len(low_quality_rows) + len(injected_rows))
    )
    labels = [(doc_id, 1) for doc_id, _ in clean_rows[::2]] + [
        (doc_id, 0) for doc_id, _ in low_quality_rows[::2]
    ]
    documents(
        spark, clean_rows + low_quality_rows + injected_rows, sources
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    ranks = read_ranks()
    encoding = build_encoding(ranks)
    unpacked = test_packing.unpack_sequences(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), ranks
    )
    output_rows = [(doc_id, encoding.decode(ids[:-1])) for doc_id, ids in unpacked]
    # The budget is 7,000 clean words: the rare source's 1,000 are upsampled 3x and the null source fills the rest.
    assert Counter(row for row in output_rows if row[0] <= 10) == Counter(
        clean_rows[:10] * 3
    )
    assert sum(len(text.split()) for doc_id, text in output_rows if doc_id > 10) == 4000
    assert all(
        set(text.split()) <= set(dict(clean_rows)[doc_id].split())
        for doc_id, text in output_rows
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, generated_dir, name):
    empty_df = documents(spark, [])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, empty_df, generated_dir)
    assert result_df.collect() == [] and (
        name == "packing" or result_df.dtypes == empty_df.dtypes
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialize:
        file_path = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file_path.exists()
    assert not file_path.parent.parent.exists()
