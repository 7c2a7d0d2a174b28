"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.runtime import checkpoint


def connected_components(graph: DataFrame) -> DataFrame:
    """Add ``component``: the smallest node reachable from each ``node``.

    ``neighbours`` is the node's adjacency list, including the node itself. Uses label propagation:
    each node sends its minimum label to its neighbours until no label changes.
    """
    labelled = checkpoint(graph.withColumn("component", F.array_min("neighbours")))
    while True:
        is_self_loop = F.col("listener") == F.col("node")
        labelled = checkpoint(
            labelled.withColumn("listener", F.explode("neighbours"))
            .groupBy("listener")
            .agg(
                F.max(F.when(is_self_loop, F.col("neighbours"))).alias("neighbours"),
                F.min("component").alias("component"),
                (
                    F.min("component") < F.min(F.when(is_self_loop, F.col("component")))
                ).alias("moved"),
            )
            .withColumnRenamed("listener", "node")
        )
        if labelled.filter("moved").isEmpty():
            return labelled.drop("moved")
