"""Queries on social contribution archives: entries, payments and validation errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.codes import STATE_BUDGET
from levybook.functions.dates import month_start
from levybook.functions.money import to_bigint_checked, ratio
from levybook.jobs import intake
from levybook.jobs.loading import ContributionLoad
from levybook.plans.dataset import INBOX_YEAR, Dataset, resolve_output_folder
from levybook.sources import archives
from levybook.sources.statements import is_accepted


def archive_member_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, validate and total the entries of configured offices in every archive.

    ``status`` is ``corrupt``, ``short``, ``bad_amount`` or ``sound``; only ``sound`` entries have totals.
    """
    data = Dataset(spark, data_dir)
    members_df = archives.members(data.triaged_archives(), data.config.offices)
    amount = to_bigint_checked("amount").alias("amount")
    return members_df.select(
        "archive_id", "entry_no", "entry_name", "office", "status", "records", amount
    )


def archive_triage(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Validate each archive and quarantine the rejected ones with a rejection reason.

    An archive is rejected as ``not_zip``, or as ``damaged`` if any entry of a configured office is invalid.
    """
    data = Dataset(spark, data_dir)
    validated_df = intake.validate_archives(
        data.archives(), data.config, resolve_output_folder(spark, out)
    )
    return validated_df.select(
        "archive_id", "bank_date", "status", "entries", "counted", "damaged"
    )


def contribution_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract individual payments from the accepted archives without persisting them."""
    data = Dataset(spark, data_dir)
    return archives.extract_payments(
        data.triaged_archives(with_payments=True), data.config.offices
    )


def contribution_record_load(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Load individual payments from the accepted archives into a table and return it.

    The table is partitioned by bank date. Each archive is loaded atomically and exactly once.
    """
    data = Dataset(spark, data_dir)
    return (
        ContributionLoad(data.config, resolve_output_folder(spark, out))
        .run(data.archives())
        .read()
    )


def contribution_to_tax_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = INBOX_YEAR,
    budget: int = STATE_BUDGET,
    chapter: str = "4130"
) -> DataFrame:
    """Compute the ratio of contributions to wage levy per district and month.

    Both are based on wages, so they should track each other. ``budget`` and ``chapter`` select the wage levy
    records. A total with no records is null, not 0.
    """
    data = Dataset(spark, data_dir)
    members_df = archives.members(
        data.triaged_archives().filter(is_accepted()), data.config.offices
    )
    contributions_df = members_df.filter(F.col("records") > 0).select(
        "bank_date", "district", F.col("amount").alias("paid")
    )
    wage_levy_df = data.statement_records(year).filter(
        (F.col("budget") == budget) & (F.col("chapter") == chapter)
    )
    return (
        contributions_df.unionByName(
            wage_levy_df.select("bank_date", "district", "amount"),
            allowMissingColumns=True,
        )
        .groupBy(month_start().alias("month"), "district")
        .agg(
            to_bigint_checked(F.sum("paid")).alias("contribution"),
            F.sum("amount").alias("wage_levy"),
        )
        .withColumn("ratio", ratio(F.col("contribution"), F.col("wage_levy")))
    )
