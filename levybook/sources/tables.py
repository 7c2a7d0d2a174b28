"""Schemas and reader for the input tables. Each table is a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_RULE_ENTRIES_SCHEMA = (
    "entry_no bigint, line_code string, clauses array<struct<budget int, chapter string, section string,"
    " paragraph string, article string, district int, coef decimal(9,6)>>"
)

SCHEMAS = {
    "statement_files": (
        "file_id bigint, folder string, file_name string, received_at timestamp_ntz, content binary"
    ),
    "contribution_archives": (
        "archive_id bigint, folder string, bank_date date, received_at timestamp_ntz, content binary"
    ),
    "ledger_records": (
        "statement_id bigint, record_no int, bank_date date, office string, budget int, section string,"
        " code string, amount bigint, received_at timestamp_ntz"
    ),
    "offices": "office string, district int, consolidated boolean",
    "tax_rules": _RULE_ENTRIES_SCHEMA,
    "draft_rules": _RULE_ENTRIES_SCHEMA,
    "report_layout": "line_code string, block string, name string, line_no int",
    "report_subtotals": "subtotal_id string, name string, line_nos array<int>",
    "subtotal_placements": "seq bigint, subtotal_id string, after_pos int",
    "report_styles": "seq bigint, style string, markers array<int>",
    "district_groups": "group_name string, districts array<int>",
}
# Optional configuration tables.
PRESENTATION_SCHEMAS = {
    "report_columns": "seq bigint, name string, heading string, districts array<int>",
    "report_wording": "term string, text string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema((SCHEMAS | PRESENTATION_SCHEMAS)[name]).parquet(
        table_path(folder, name)
    )
