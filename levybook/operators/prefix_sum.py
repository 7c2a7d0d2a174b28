"""Distributed prefix sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levybook.runtime import prepare_lookup, stage


def with_running_sum(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``running``, the inclusive running sum of ``value_col``, and ``group_total``.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned,
    and each partition is summed independently and offset by the totals of the preceding partitions.
    The ``by`` columns must be non-null, and ``order_by`` must be unique within a group.
    """
    # Range boundaries are sampled, so materialise the partitioning before two branches depend on it.
    partitioned = stage(
        df.repartitionByRange(*by, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by)
    offsets = prepare_lookup(
        partitioned.groupBy(*by, "range_no")
        .agg(F.sum(value_col).alias("subtotal"))
        .select(
            *by,
            "range_no",
            (
                F.sum("subtotal").over(group_window.orderBy("range_no"))
                - F.col("subtotal")
            ).alias("shift"),
            F.sum("subtotal").over(group_window).alias("group_total"),
        )
    )
    local_running_sum = F.sum(value_col).over(
        Window.partitionBy(*by, "range_no").orderBy(*order_by)
    )
    return (
        partitioned.withColumn("running", local_running_sum)
        .join(offsets, [*by, "range_no"])
        .withColumn("running", F.col("running") + F.col("shift"))
        .drop("range_no", "shift")
    )
