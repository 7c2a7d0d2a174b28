"""Cluster offices into peer groups using k-means on the mix of taxes that each one reports.

Spark aggregates the ledger to one share per office and chapter. Mistyped codes can make that matrix arbitrarily
wide, but its rank is at most the number of offices, so blocks of columns are reduced by QR decomposition, which
preserves distances. Each random initialisation then runs to convergence in a task, and the lowest-cost run is kept.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levybook.runtime import checkpoint, prepare_lookup, spread

_RESULT_SCHEMA = "office string, records bigint, cluster string, distance double, cost double, seed int"


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def _k_means(
    points: np.ndarray, clusters: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means to convergence and return each point's label and squared distance to its centroid.

    Centroids are sampled as in k-means++, both initially and whenever a cluster becomes empty.
    """
    rng = np.random.default_rng(seed)
    clusters = min(clusters, len(np.unique(points, axis=0)))
    centroids, labels = points[[rng.integers(len(points))]], None
    while True:
        while len(centroids) < clusters:
            min_distances = _squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_distances / min_distances.sum())]
            )
        distances = _squared_distances(points, centroids)
        if np.array_equal(distances.argmin(axis=1), labels):
            return labels, distances.min(axis=1)
        labels = distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )


def _pivot_shares(shares: pd.DataFrame) -> pd.DataFrame:
    return shares.pivot(
        index=["office", "records"], columns="axis", values="share"
    ).fillna(0.0)


def _rotate_block(shares: pd.DataFrame) -> pd.DataFrame:
    """Project one block of columns onto an orthonormal basis with at most as many axes as there are offices."""
    pivoted = _pivot_shares(shares)
    reduced = pd.DataFrame(
        np.linalg.qr(pivoted.to_numpy().T, mode="r").T, pivoted.index
    )
    prefixed = reduced.add_prefix(f"{shares['block'].iloc[0]} ")
    return prefixed.melt(
        var_name="axis", value_name="share", ignore_index=False
    ).reset_index()


def _reduce_dimensions(shares: DataFrame, axes_per_task: int) -> DataFrame:
    while True:
        shares = checkpoint(shares)
        num_offices, num_axes = shares.agg(
            F.count_distinct("office"), F.count_distinct("axis")
        ).first()
        num_blocks = num_axes // max(axes_per_task, 4 * num_offices)
        if not num_blocks:
            return shares
        by_block = shares.withColumn(
            "block", F.pmod(F.xxhash64("axis"), F.lit(num_blocks))
        ).groupBy("block")
        shares = by_block.applyInPandas(
            _rotate_block, "office string, records bigint, axis string, share double"
        )


def _cluster_offices(shares: pd.DataFrame, clusters: int) -> pd.DataFrame:
    seed = int(shares["seed"].iloc[0])
    features = _pivot_shares(shares)
    # Round off floating-point error from the rotation so that identical feature vectors compare equal.
    labels, squared_distances = _k_means(features.to_numpy().round(12), clusters, seed)
    offices = features.index.to_frame(index=False)
    return offices.assign(
        cluster=offices["office"].groupby(labels).transform("min"),
        distance=np.sqrt(squared_distances),
        cost=squared_distances.sum(),
        seed=seed,
    )


def find_peer_groups(
    rows: DataFrame, clusters: int = 4, num_runs: int = 8, axes_per_task: int = 2048
) -> DataFrame:
    """Return each office's ``cluster``, labelled by its lowest office code, and ``distance`` to the centroid."""
    axis = F.concat_ws(" ", "budget", "chapter").alias("axis")
    counts = checkpoint(
        rows.where(F.col("code").isNotNull()).groupBy("office", axis).count()
    )
    totals = prepare_lookup(
        counts.groupBy("office").agg(F.sum("count").alias("records"))
    )
    shares = counts.join(totals, "office").selectExpr(
        "office", "records", "axis", "count / records AS share"
    )
    seeds = F.explode(F.sequence(F.lit(1), F.lit(num_runs)))
    seeded = spread(
        _reduce_dimensions(shares, axes_per_task).withColumn("seed", seeds), "seed"
    )
    runs = seeded.groupBy("seed").applyInPandas(
        lambda pdf: _cluster_offices(pdf, clusters), _RESULT_SCHEMA
    )
    cost_rank = F.row_number().over(
        Window.partitionBy("office").orderBy("cost", "seed")
    )
    return (
        runs.withColumn("place", cost_rank)
        .where("place = 1")
        .drop("cost", "seed", "place")
    )
