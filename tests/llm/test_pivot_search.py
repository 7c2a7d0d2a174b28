"""Tests for the pivot index, checked against brute-force k-nearest-neighbor search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from levybook.llm.pivot_search import build_index, quantize, top_k

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(rows, queries, k):
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbors)


def search(spark, rows, queries, k, **options):
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"score": F.lit("extra"), "shard": F.lit("extra")}
    )
    index = build_index(vectors_df, **options)
    queries_df = spark.createDataFrame(queries, SCHEMA).toDF("query_id", "vector")
    return index, sorted(map(tuple, top_k(index, queries_df, k).collect()))


def test_clustered_search_is_exact_and_prunes_distant_cells(spark):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-500, 500, (12, 6))
    rows = list(
        enumerate(
            (
                centroids[rng.integers(0, 12, 3000)] + rng.integers(-9, 9, (3000, 6))
            ).tolist()
        )
    )
    index, actual = search(spark, rows, rows[::50], 5, pivots=24, shard_rows=200)
    assert actual == brute_force_knn(rows, rows[::50], 5)

    kth_scores = np.array([score for _, rank, _, score in actual if rank == 5])
    bounds = index.cells.bounds(
        np.array([vector for _, vector in rows[::50]], float), index.pivots
    )
    assert (bounds >= kth_scores[:, None]).mean() < 0.3


def test_skewed_vectors_are_spread_across_shards_and_ties_break_by_lowest_id(spark):
    random_vectors = np.random.default_rng(2).integers(-2, 3, (1000, 4)).tolist()
    rows = list(enumerate([*random_vectors, *[[2, 2, 2, 2]] * 500]))
    index, actual = search(spark, rows, rows[::30], 7, pivots=4, shard_rows=100)
    assert actual == brute_force_knn(rows, rows[::30], 7)
    assert index.rows.groupBy("shard").count().agg(F.max("count")).first()[0] < 160


def test_handles_edge_case_rows(spark):
    large = 2**30 + 1
    valid_rows = [
        (1, [1, 2, 3]),
        (2, [4]),
        (3, []),
        (4, [0, 0, 0]),
        (4, [0, 0, 0]),
        (-5, [large, large, 1]),
        (6, [large]),
    ]
    queries = [(1, [1, 2, 3]), (3, []), (-5, [large, large, 1]), (9, [1, 1, 1, 1, 1])]
    invalid_rows = [(None, [9, 9, 9]), (7, None), (8, [9, None])]
    _, actual = search(
        spark, valid_rows + invalid_rows, [*queries, (1, [7, 7, 7]), *invalid_rows], 9
    )
    assert actual == brute_force_knn(valid_rows, queries, 9)


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_empty_input_or_self_match_returns_no_neighbors(spark, rows, queries):
    assert search(spark, rows, queries, 5)[1] == []


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = spark.createDataFrame([(row,) for row in rows], "embedding array<float>")
    assert [row[0] for row in df.select(quantize(df.embedding)).collect()] == [
        [128, -1],
        [],
        *[None] * 4,
    ]
