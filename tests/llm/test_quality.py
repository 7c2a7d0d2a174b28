"""Tests for the quality classifier on held-out texts. Low-quality examples are deliberately corrupted."""

import numpy as np
import pytest

from levybook.llm import quality
from tests.llm.texts import documents, generate_prose


def junk(seed):
    words = generate_prose(seed, 40).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        f"{words[0]} " * 40,
    ][seed % 3]


def generate_examples(seeds):
    return [
        (seed, generate_prose(seed, 40) if seed % 2 else junk(seed)) for seed in seeds
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    return quality.train(
        documents(spark, generate_examples(range(200))),
        labels(spark, [(n, n % 2) for n in range(200)]),
    )


def test_filter_classifies_held_out_texts_without_modifying_rows(spark, model):
    held_out_df = documents(spark, generate_examples(range(1000, 1200)))
    assert sorted(quality.filter_by_quality(held_out_df, model).collect()) == sorted(
        held_out_df.filter("doc_id % 2 = 1").collect()
    )


def test_end_of_long_text_affects_score(spark, model):
    rows = [
        (1, generate_prose(1, 2000)),
        (2, " ".join([generate_prose(1, 2000), *map(junk, range(3000))])),
    ]
    scores = dict(
        quality.with_score(documents(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[2] < 0.3 < 0.7 < scores[1]


def test_scores_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "x" * 500_000), (4, "é"), (4, "é")]
    scores = [
        row.score
        for row in quality.with_score(documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[1] == scores[2] == scores[3] and scores[4] == scores[5]
    assert quality.with_score(documents(spark, []), model).collect() == []


def test_training_ignores_duplicates_and_invalid_labels(spark, model):
    rows = [
        *generate_examples(range(200)),
        *generate_examples(range(50)),
        (None, "a"),
        (300, "b"),
        (301, "c"),
        (302, "d"),
    ]
    label_rows = [(n % 200, n % 2) for n in range(250)] + [
        (None, 1),
        (300, None),
        (301, 7),
        (302, 0),
        (302, 1),
        (303, 1),
    ]
    assert np.array_equal(
        quality.train(documents(spark, rows), labels(spark, label_rows)).embeddings,
        model.embeddings,
    )


@pytest.mark.parametrize(
    "marks, options",
    [([], {}), ([(1, 1)], {"sample_bytes": 3}), ([(1, 1)], {"sample_rows": 0})],
)
def test_empty_training_sample_gives_neutral_score(spark, marks, options):
    corpus_df = documents(spark, [(1, "some text")])
    assert (
        quality.with_score(
            corpus_df, quality.train(corpus_df, labels(spark, marks), **options)
        )
        .first()
        .score
        == 0.5
    )


def test_trains_on_null_and_empty_texts(spark):
    corpus_df = documents(spark, [(1, None), (2, "")])
    model = quality.train(corpus_df, labels(spark, [(1, 1), (2, 1)]))
    assert all(
        0.7 < row.score < 1 for row in quality.with_score(corpus_df, model).collect()
    )
