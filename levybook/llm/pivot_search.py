"""Exact search for the largest inner products, in an index of vectors by nearest pivot and distance to it.

The vectors of one pivot within a range of distances form an annulus. By the triangle inequality none of
them is closer to a query than the annulus itself, which bounds their inner products with it. A search opens
annuli in the order of that bound and stops when none can reach its last result. See Jagadish, Ooi, Tan, Yu
and Zhang, "iDistance" (2005). The pivots decide only how much is skipped, never what is found.

The index is cut into shards along its key. A query first visits one shard near it, and then those others
that could improve on what it found there. Queries are shuffled, not broadcast, so there may be any number.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levybook.llm.arrays import concat_ranges
from levybook.llm.scratch import keep

_RINGS_PER_PIVOT = 8
_ANNULUS_ROWS = 256
_QUERIES_PER_BATCH = 1024
_MIN_SHARD_ROWS = 1024
# To allow for floating-point error, bounds are widened by this fraction of the squared terms used to compute them.
_ROUNDING_TOLERANCE = 1e-6


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    values = embedding.cast("array<double>")
    all_finite = F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


class Annuli(NamedTuple):
    """The pivot, inner and outer radii, and maximum squared vector norm of each annulus."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each (query, annulus) pair."""
        query_sq_norms = np.square(queries).sum(axis=1, keepdims=True)
        pivot_distances = _pairwise_distances(queries, pivots)[:, self.pivot]
        min_distances = np.maximum(
            np.maximum(self.inner - pivot_distances, pivot_distances - self.outer), 0
        )
        distance_bound = (query_sq_norms + self.norm - np.square(min_distances)) / 2
        radius_bound = (queries @ pivots.T)[:, self.pivot] + np.sqrt(
            query_sq_norms
        ) * self.outer
        return np.minimum(distance_bound, radius_bound) + _ROUNDING_TOLERANCE * (
            query_sq_norms + self.norm + np.square(pivot_distances)
        )


@dataclass(frozen=True)
class PivotIndex:
    """The indexed ``rows``, with metadata for up to eight ``cells`` per pivot and each cell's shard range."""

    rows: DataFrame
    pivots: np.ndarray
    cells: Annuli
    first_shard: np.ndarray
    last_shard: np.ndarray


def build_index(
    vectors: DataFrame,
    pivots: int = 64,
    sample_rows: int = 4096,
    shard_rows: int = 1 << 16,
) -> PivotIndex:
    """Build an index over the integer array column ``vector``, with rows identified by ``vec_id``.

    The pivots are the k-means centroids of a sample of at most ``sample_rows`` rows. Rows with a null ID or
    vector are dropped, duplicates are kept, and short vectors are zero-padded. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors, "vec_id")
    row_count, dimension = vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample_table = (
        vectors.sample(min(1.0, sample_rows / max(row_count, 1)), seed=0)
        .limit(sample_rows)
        .toArrow()
    )
    sample = (
        _to_matrix(sample_table["vector"].combine_chunks(), dimension)
        if len(sample_table)
        else np.zeros((1, dimension))
    )
    centroids = _k_means(sample.astype(float), pivots)
    ring_radii = np.quantile(
        _pairwise_distances(sample.astype(float), centroids).min(axis=1),
        np.arange(1, _RINGS_PER_PIVOT) / _RINGS_PER_PIVOT,
    )

    @F.arrow_udf("cell bigint, distance double, norm double")
    def compute_index_key(batch: pa.Array) -> pa.Array:
        points = _to_matrix(batch, dimension).astype(float)
        pivot_ids = _pairwise_distances(points, centroids).argmin(axis=1)
        distances = np.linalg.norm(points - centroids[pivot_ids], axis=1)
        key_fields = [
            pivot_ids * _RINGS_PER_PIVOT + np.searchsorted(ring_radii, distances),
            distances,
            np.square(points).sum(axis=1),
        ]
        return pa.StructArray.from_arrays(key_fields, ["cell", "distance", "norm"])

    keyed_df = vectors.withColumn("key", compute_index_key("vector")).select(
        "vec_id", "vector", "key.*"
    )
    keyed_df = keep(keyed_df.withColumn("row_no", F.monotonically_increasing_id()))
    cell_stats_df = keyed_df.groupBy("cell").agg(
        F.count("*"), F.min("distance"), F.max("distance"), F.max("norm")
    )
    cell_ids, counts, *cell_extents = (
        column.to_numpy() for column in cell_stats_df.toArrow().sort_by("cell").columns
    )

    # Hash each row to an offset within its cell, so that a skewed cell is spread evenly across several shards.
    shard_rows = min(
        shard_rows,
        max(-(-row_count // spark.sparkContext.defaultParallelism), _MIN_SHARD_ROWS),
    )
    offsets = np.cumsum(counts) - counts
    offsets_df = spark.createDataFrame(
        pa.table({"cell": cell_ids, "before": offsets, "rows": counts})
    )
    sharded_df = keyed_df.join(F.broadcast(offsets_df), "cell").select(
        F.expr(f"(before + pmod(xxhash64(row_no), rows)) div {shard_rows}").alias(
            "shard"
        ),
        F.expr(f"cell div {_RINGS_PER_PIVOT}").alias("pivot"),
        "distance",
        "vec_id",
        "vector",
    )
    cells = Annuli(cell_ids // _RINGS_PER_PIVOT, *cell_extents)
    return PivotIndex(
        sharded_df,
        centroids,
        cells,
        offsets // shard_rows,
        (offsets + counts - 1) // shard_rows,
    )


def top_k(index: PivotIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each ``query_id``'s ``vector``, or all if there are fewer.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Rows
    with the query's own id are no candidates. Queries with a null id or vector get no rows, nor does any query
    of an empty index. A repeated query id is answered once, for its smallest vector. Scores must fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    queries = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    assigned_queries = keep(_with_home_shard(index, queries))
    home_hits = keep(
        _search_shards(
            index,
            assigned_queries.withColumns(
                {"shard": F.col("home"), "floor": F.lit(float("-inf"))}
            ),
            k,
        )
    )
    thresholds = home_hits.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor")
    )
    routed_queries = _with_candidate_shards(
        index,
        assigned_queries.join(thresholds, "query_id", "left").fillna(
            {"floor": float("-inf")}
        ),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    all_hits = home_hits.unionByName(_search_shards(index, routed_queries, k))
    return all_hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(F.col(id_column).isNotNull() & ~F.exists("vector", F.isnull))


def _with_home_shard(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """Add ``home``, a shard containing the cell with the highest upper bound for the query's nearest pivot."""
    pivots = index.pivots
    cells = index.cells
    first_shard = index.first_shard
    last_shard = index.last_shard

    @F.arrow_udf("bigint")
    def assign_home_shard(id_hashes: pa.Array, vectors: pa.Array) -> pa.Array:
        points = _to_matrix(vectors, pivots.shape[1]).astype(float)
        distances = _pairwise_distances(points, pivots)[:, cells.pivot]
        is_nearest = distances == distances.min(axis=1, keepdims=True)
        best_cell = np.where(is_nearest, cells.bounds(points, pivots), -np.inf).argmax(
            axis=1
        )
        return pa.array(
            first_shard[best_cell]
            + id_hashes.to_numpy() % (last_shard - first_shard + 1)[best_cell]
        )

    return queries.withColumn(
        "home",
        (
            assign_home_shard(F.xxhash64("query_id"), "vector")
            if len(first_shard)
            else F.lit(0).cast("bigint")
        ),
    )


def _with_candidate_shards(index: PivotIndex, queries: DataFrame) -> DataFrame:
    """Return a row per query and non-home ``shard`` with a cell whose upper bound is at least the query's ``floor``."""
    pivots = index.pivots
    cells = index.cells
    first_shard = index.first_shard
    last_shard = index.last_shard

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
            home_shards = batch["home"].to_numpy()
            is_candidate = (
                cells.bounds(points, pivots) >= batch["floor"].to_numpy()[:, None]
            )
            for shard in range(last_shard.max(initial=-1) + 1):
                shard_queries = batch.filter(
                    is_candidate[:, (first_shard <= shard) & (shard <= last_shard)].any(
                        axis=1
                    )
                    & (home_shards != shard)
                )
                if len(shard_queries):
                    yield shard_queries.append_column(
                        "shard", pa.repeat(shard, len(shard_queries))
                    )

    schema = (
        "query_id bigint, vector array<bigint>, home bigint, floor double, shard bigint"
    )
    return queries.select("query_id", "vector", "home", "floor").mapInArrow(
        route_queries, schema
    )


def _search_shards(index: PivotIndex, routed_queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits per query and ``shard``. Each task loads one shard at a time and streams its queries."""
    pivots = index.pivots

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shard_id, shard = None, None
        for (shard_id, is_query), group in groupby(
            _split_batches_by_key(batches), key=lambda item: item[0]
        ):
            if not is_query:
                loaded_shard_id = shard_id
                shard = _Shard(pa.concat_batches([batch for _, batch in group]), pivots)
            elif shard_id == loaded_shard_id:
                for _, batch in group:
                    for offset in range(0, len(batch), _QUERIES_PER_BATCH):
                        yield shard.search(batch.slice(offset, _QUERIES_PER_BATCH), k)

    return (
        index.rows.unionByName(routed_queries.drop("home"), allowMissingColumns=True)
        .withColumn("visiting", F.col("query_id").isNotNull())
        .repartition(int(index.last_shard.max(initial=0)) + 1, "shard")
        .sortWithinPartitions("shard", "visiting", "pivot", "distance")
        .mapInArrow(search_partition, "query_id bigint, vec_id bigint, score bigint")
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches wherever ``shard`` or ``visiting`` changes."""
    for batch in batches:
        keys = batch["shard"].to_numpy() * 2 + batch["visiting"].to_numpy(
            zero_copy_only=False
        )
        for key, start, count in zip(
            *np.unique(keys, return_index=True, return_counts=True), strict=True
        ):
            yield divmod(int(key), 2), batch.slice(start, count)


class _Shard:
    """An in-memory index shard whose rows are sorted by key and split into narrow annuli."""

    def __init__(self, rows: pa.RecordBatch, pivots: np.ndarray):
        self.pivots = pivots
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["vector"], pivots.shape[1])
        pivot_ids = rows["pivot"].to_numpy()
        distances = rows["distance"].to_numpy()
        starts = np.flatnonzero(
            (np.arange(len(pivot_ids)) - np.searchsorted(pivot_ids, pivot_ids))
            % _ANNULUS_ROWS
            == 0
        )
        stops = np.r_[starts[1:], len(pivot_ids)]
        max_sq_norms = np.maximum.reduceat(
            np.square(self.vectors, dtype=float).sum(axis=1), starts
        )
        self.annuli = Annuli(
            pivot_ids[starts], distances[starts], distances[stops - 1], max_sq_norms
        )
        self.members = [
            start + np.argsort(self.ids[start:stop])
            for start, stop in zip(starts, stops, strict=True)
        ]

    def search(self, query_batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` hits in this shard.

        Annuli are scanned in descending order of upper bound, twice as many per iteration, until no
        remaining bound reaches the query's score threshold.
        """
        query_ids = query_batch["query_id"].to_numpy()
        thresholds = query_batch["floor"].to_numpy().copy()
        queries = _to_matrix(query_batch["vector"], self.pivots.shape[1])
        bounds = self.annuli.bounds(queries.astype(float), self.pivots)
        scan_rank = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        top_hits = np.empty((3, 0), np.int64)
        num_scanned = 0
        while (
            should_scan := (scan_rank >= num_scanned)
            & (scan_rank <= 2 * num_scanned)
            & (bounds >= thresholds[:, None])
        ).any():
            candidates = [top_hits]
            for annulus in np.flatnonzero(should_scan.any(axis=0)):
                active_queries = np.flatnonzero(should_scan[:, annulus])
                members = self.members[annulus]
                scores = _inner_products(queries[active_queries], self.vectors[members])
                is_hit = (scores >= thresholds[active_queries, None]) & (
                    query_ids[active_queries, None] != self.ids[members]
                )
                query_idx, member_idx = np.nonzero(is_hit)
                candidates.append(
                    _top_k_per_query(
                        np.stack(
                            [
                                active_queries[query_idx],
                                self.ids[members[member_idx]],
                                scores[is_hit],
                            ]
                        ),
                        k,
                    )[0]
                )
            top_hits, ranks = _top_k_per_query(np.concatenate(candidates, axis=1), k)
            thresholds[top_hits[0, ranks == k - 1]] = top_hits[2, ranks == k - 1]
            num_scanned = 2 * num_scanned + 1
        return pa.record_batch(
            {
                "query_id": query_ids[top_hits[0]],
                "vec_id": top_hits[1],
                "score": top_hits[2],
            }
        )


def _top_k_per_query(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` hits and their 0-based ranks. Each column of ``hits`` is (query, ID, score)."""
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    return hits[:, ranks < k], ranks[ranks < k]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 if it represents every partial sum exactly, otherwise Python ints."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if np.abs(left_float).max() * np.abs(right_float).max() * left.shape[1] < 2**53:
        return (left_float @ right_float.T).astype(np.int64)
    return (left.astype(object) @ right.astype(object).T).astype(np.int64)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == dimension).all():
        return values.reshape(len(vectors), dimension)
    width = max(dimension, lengths.max())
    padded = np.zeros((len(vectors), width), np.int64)
    padded.ravel()[concat_ranges(np.arange(len(vectors)) * width, lengths)] = values
    return padded[:, :dimension]


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        np.square(points).sum(axis=1, keepdims=True)
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _k_means(
    sample: np.ndarray, num_clusters: int, num_iterations: int = 8
) -> np.ndarray:
    unique_points = np.unique(sample, axis=0)
    centroids = np.random.default_rng(0).permutation(unique_points)[:num_clusters]
    for _ in range(num_iterations):
        assignments = _pairwise_distances(unique_points, centroids).argmin(axis=1)
        centroids = np.stack(
            [
                unique_points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return centroids
