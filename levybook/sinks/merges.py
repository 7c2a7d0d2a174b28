"""Merge strategies for stored tables. Merges read and rewrite only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.runtime import checkpoint
from levybook.sinks.stored_table import StoredTable


def _merge(
    table: StoredTable,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch: int | None,
) -> None:
    """Overwrite the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)`` in one commit."""
    if not table.version:
        table.append(updates_df, batch)
    elif table.partition_by is None:
        table.overwrite(merge_fn(table.read(), updates_df), batch)
    else:
        affected_partitions = table.partitions_of(updates_df)
        table.replace(
            merge_fn(table.read(affected_partitions), updates_df),
            affected_partitions,
            batch,
        )


def upsert(
    table: StoredTable, df: DataFrame, keys: Sequence[str], batch: int | None = None
) -> None:
    """Insert rows, replacing existing rows with the same keys. ``df`` may be evaluated twice."""

    def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        union_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            updates_df.withColumn("is_new", F.lit(True))
        )
        latest_row = F.max_by(F.struct(*updates_df.columns), "is_new")
        return union_df.groupBy(*keys).agg(latest_row.alias("row")).select("row.*")

    _merge(table, df, apply_updates, batch)


def merge_aggregates(
    table: StoredTable,
    df: DataFrame,
    keys: Sequence[str],
    measures: dict[str, Callable[[str], Column]],
    batch: int,
) -> None:
    """Merge a batch of rows into the stored aggregates exactly once.

    ``measures`` maps each column to its aggregate function, which must support incremental
    re-aggregation, such as sum, min or max.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(
            *[agg_fn(name).alias(name) for name, agg_fn in measures.items()]
        )

    if not table.has_batch(batch):
        _merge(
            table,
            checkpoint(aggregate(df)),
            lambda existing, updates: aggregate(existing.unionByName(updates)),
            batch,
        )


def insert_if_absent(table: StoredTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows whose keys are not already in the table. Key columns must be non-null."""
    if table.version:
        df = df.join(
            table.read().select(*keys).distinct(), list(keys), "left_anti"
        ).select(*df.columns)
    table.append(df)
