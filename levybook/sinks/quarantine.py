"""Quarantine tables that store rejected input with its rejection reason, so no amounts are silently dropped."""

from pyspark.sql import DataFrame, SparkSession

from levybook.sinks.merges import insert_if_absent
from levybook.sinks.stored_table import StoredTable

STATEMENTS = "statements"
ARCHIVES = "archives"
LEDGER_ROWS = "ledger_rows"
COMPACTION = "compaction"
KINDS = (STATEMENTS, ARCHIVES, LEDGER_ROWS, COMPACTION)
_KEY_COLUMNS = {
    STATEMENTS: ["file_id"],
    ARCHIVES: ["archive_id"],
    LEDGER_ROWS: ["statement_id", "record_no"],
}


def table(spark: SparkSession, output_dir: str, kind: str) -> StoredTable:
    """Return the quarantine table for one kind of input, under a job's output folder."""
    return StoredTable(spark, f"{output_dir}/quarantine/{kind}")


def add(rejected_df: DataFrame, output_dir: str, kind: str) -> None:
    """Quarantine rejected records, skipping any that an earlier run recorded with the same reason."""
    insert_if_absent(
        table(rejected_df.sparkSession, output_dir, kind),
        rejected_df,
        [*_KEY_COLUMNS[kind], "received_at", "reason"],
    )
