"""Queries that inspect and validate the configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.configuration import Configuration
from levybook.operators import config_checks, rules


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested rule file to one row per clause, with default weights applied."""
    return rules.with_rule_id(Configuration(spark, data_dir).rules)


def report_skeleton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report structure without amounts: ordered lines, inserted subtotals, row numbers and styles.

    Each row has either a ``line_code`` or a ``subtotal_id``; ``members`` is the number of lines it sums.
    """
    member_count = F.size("line_codes").alias("members")
    styled_rows_df = Configuration(spark, data_dir).styled_rows
    return styled_rows_df.select(
        "block", "row_no", "line_code", "subtotal_id", "name", member_count, "style"
    )


def configuration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find integrity issues across the configuration tables that would drop amounts or rows from the report.

    Returns one row per finding type and affected line, district, subtotal or style. A missing table or a
    duplicate key raises an error instead.
    """
    config = Configuration(spark, data_dir)
    config.validate()
    return config_checks.check_config_integrity(
        offices=config.offices,
        entries=config.table("tax_rules"),
        layout=config.layout,
        subtotals=config.table("report_subtotals"),
        placements=config.table("subtotal_placements"),
        styles=config.table("report_styles"),
        columns=config.columns,
    )


def draft_rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the draft rule file against the rule format.

    Returns one row per violation in an entry or clause, so an empty result means the file is ready to use.
    """
    config = Configuration(spark, data_dir)
    return config_checks.validate_rule_file(
        config.table("draft_rules"), config.layout, config.offices
    )
