"""SparkSession builder tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A sum that overflows must fail rather than wrap around.
    "spark.sql.ansi.enabled": "true",
    # Small partitions can be expensive here (e.g. writing one file per date), so limit coalescing to keep cores busy.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Each sort, aggregation and broadcast zeroes a full memory page (up to 64 MB by default) regardless of row count.
    # A task can address 8,192 pages, so this size still allows 16 GB per task.
    "spark.buffer.pageSize": "2m",
    # Micro-batches and reruns generate the same code, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and shuffle partitions are left to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("levybook").config(map=settings).getOrCreate()
