"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from levybook.llm.components import connected_components
from levybook.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from levybook.llm.scratch import scratch
from levybook.llm.segments import SizeBands, allocate_differences
from tests.llm.texts import documents, replace_random_words, generate_prose


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(rows, width, percent):
    shingle_sets = sorted(
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    )
    overlaps = (
        (a, b, len(set_a & set_b), len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
    )
    return [
        (a, b, shared, union)
        for a, b, shared, union in overlaps
        if shared and 100 * shared >= percent * union
    ]


def assert_exact_groups(spark, rows, width, percent, **options):
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, *_ in brute_force_similar_pairs(rows, width, percent):
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    expected = [
        (doc_id, len(shingles(text, width)), labels[doc_id]) for doc_id, text in rows
    ]
    actual = find_similar_groups(
        documents(spark, rows), width, percent / 100, **options
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_groups_handle_threshold_boundaries_transitive_chains_and_edge_cases(spark):
    words = generate_prose(1, 102).split()
    chain = generate_prose(2, 400).split()
    long_text = generate_prose(3, 40_000)
    texts = [
        " ".join(words),
        " ".join(words[:92]),
        " ".join(generate_prose(4, 102).split()[:91]),
        generate_prose(4, 102),
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(296, -1, -4)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "oNE\x0btwo ",
        "one",
        "É",
        "é",
        "one\xa0two",
    ]
    texts += [long_text, replace_random_words(long_text, 9, 1)]
    rows = [
        *enumerate(texts),
        (None, long_text),
        (0, texts[0]),
        (500, generate_prose(5, 30)),
        (500, "one"),
        (501, generate_prose(5, 30)),
    ]
    assert_exact_groups(spark, rows, 3, 90)


def test_finds_near_duplicate_groups_much_larger_than_block_size(spark):
    dense_cluster_text = generate_prose(1, 200)
    sparse_cluster_text = generate_prose(2, 100)
    texts = [
        replace_random_words(dense_cluster_text, 1 + 9 * (seed % 20 == 0), seed)
        for seed in range(150)
    ] + [dense_cluster_text] * 50
    texts += [
        replace_random_words(
            replace_random_words(sparse_cluster_text, 2, seed // 3), 1, 1000 + seed
        )
        for seed in range(120)
    ]
    random.Random(0).shuffle(texts)
    assert_exact_groups(spark, list(enumerate(texts)), 5, 80, block_shingles=2500)


@pytest.mark.parametrize("percent", [60, 80])
def test_finds_all_pairs_when_all_segments_are_frequent(spark, percent):
    rng = random.Random(percent)
    vocabulary = generate_prose(1, 22).split()
    texts = {
        " ".join(sorted(rng.sample(vocabulary, rng.randint(1, 20)))) for _ in range(400)
    }
    rows = list(enumerate(sorted(texts)))
    members_df, pairs_df = find_similar_pairs(
        documents(spark, [*rows, (999, rows[7][1].upper())]), 1, percent / 100, 1500
    )
    expected = brute_force_similar_pairs([*rows, (999, rows[7][1].upper())], 1, percent)
    exact_duplicates = {b: a for a, b, shared, union in expected if shared == union}
    assert {
        row.doc_id: row.class_id
        for row in members_df.filter("doc_id != class_id").collect()
    } == exact_duplicates
    assert sorted(map(tuple, pairs_df.collect())) == [
        pair for pair in expected if pair[1] not in exact_duplicates
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    article = generate_prose(1, 300)
    rows = [
        (5, article),
        (3, replace_random_words(article, 1, 1)),
        (7, generate_prose(2, 50)),
        (7, generate_prose(2, 50)),
        (8, None),
        (None, "x"),
    ]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 7, 8, None]
    )


def test_empty_input_returns_no_groups(spark):
    assert_exact_groups(spark, [], 3, 90)


def test_allocation_avoids_long_posting_lists():
    assert allocate_differences(
        np.array([0, 900, 1, 900]), np.array([2, 0, 900, 900]), 3
    ).tolist() == [2, 0, 1, 0]


@pytest.mark.parametrize("threshold", [0.51, 0.8, 0.9, 0.99, 1.0])
def test_set_size_maps_to_at_most_two_bands_with_enough_segments(threshold):
    bands = SizeBands(threshold)
    for size in range(1, 3000):
        assert 1 <= len(bands.of(size)) <= 2
        assert all(
            bands.too_many(size, bands.largest(band)) < bands.segments(band)
            for band in bands.of(size)
        )


def test_connected_components_of_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2000, leaf) for leaf in range(1000, 1200)),
    ]
    with scratch(spark) as materialize:
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint"), materialize
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [2000, *range(1001, 1200)], 1000
    )
