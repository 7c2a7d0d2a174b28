"""Connected components of large sparse graphs in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.llm.scratch import Materializer


def connected_components(pairs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` in the two-column edge list ``pairs_df`` to its ``root``, the smallest node in its component.

    Roots themselves have no row. Each iteration attaches a node to its smallest neighbour, or directly to that
    neighbour's parent (pointer jumping), and moves its other edges to its parent. Adjacency lists are never
    collected, and both sides of each join are materialized so that Spark can split skewed join keys.
    """
    edges_df = materialize(_orient_edges(pairs_df))
    while True:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("root").alias("hook"))
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "next_hook"), "root", "left"
        )
        new_root = F.coalesce("next_hook", "root")
        new_node = F.when(F.col("root") == F.col("hook"), F.col("node")).otherwise(
            F.col("hook")
        )
        has_changed = (new_root != F.col("root")) | (new_node != F.col("node"))
        updated_df = materialize(
            joined_df.select(
                new_node.alias("node"),
                new_root.alias("root"),
                has_changed.alias("moved"),
            )
        )
        if updated_df.filter("moved").isEmpty():
            return edges_df
        edges_df = materialize(_orient_edges(updated_df.drop("moved")))


def _orient_edges(pairs_df: DataFrame) -> DataFrame:
    oriented_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("node"),
        F.least(*pairs_df.columns).alias("root"),
    )
    return oriented_df.filter("node != root").distinct()
