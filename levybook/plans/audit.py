"""Audit queries on individual records and on statement delivery by offices."""

from pyspark.sql import DataFrame, SparkSession

from levybook.operators import clipping, delivery, record_audit, trends
from levybook.plans.dataset import Dataset


def largest_receipts(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return the largest receipts and refunds per district and month.

    Replayed records are deduplicated. Ties are broken by the earliest statement and record.
    """
    return record_audit.find_largest_records(
        Dataset(spark, data_dir).usable_rows(), top
    )


def refund_matching(
    spark: SparkSession, data_dir: str, *, within_days: int = 30
) -> DataFrame:
    """Match each refund to the most recent prior receipt that it reverses, if any.

    The receipt must have the same office, budget and code and exactly the opposite amount. One receipt can
    match multiple refunds.
    """
    return record_audit.match_refunds(
        Dataset(spark, data_dir).usable_rows(), within_days
    )


def monetary_unit_sample(
    spark: SparkSession, data_dir: str, *, draws: int = 200
) -> DataFrame:
    """Draw a systematic sample of each district's receipts, with probability proportional to amount.

    ``step`` is the sampling interval: the district total divided by ``draws``. A receipt of at least one
    interval is always selected.
    """
    return record_audit.sample_monetary_units(
        Dataset(spark, data_dir).usable_rows(), draws
    )


def clipped_amount_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline range of receipt amounts per office and chapter using sigma clipping.

    Log amounts more than three standard deviations from the mean are dropped iteratively until convergence.
    """
    return clipping.compute_clipped_baselines(Dataset(spark, data_dir).usable_rows())


def daily_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in daily receipts per district and line.

    ``usual`` is the median of a series of at least ten days, and ``spread`` is its median absolute deviation
    (MAD). A day is flagged when it is more than ten MADs from the median.
    """
    return trends.detect_outliers(Dataset(spark, data_dir).line_totals())


def missing_statement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive business days on which a configured office has no statement for a budget.

    Business days are the weekdays present in the ledger. A gap is ``ongoing`` if it includes the latest one.
    """
    data = Dataset(spark, data_dir)
    return delivery.find_statement_gaps(data.ledger(), data.config.offices)


def office_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize statement delivery timeliness per office and month.

    Delay is measured in calendar days from the bank date. A statement is late if its delay is two days or more.
    """
    data = Dataset(spark, data_dir)
    return delivery.summarize_timeliness(
        delivery.compute_statement_delays(data.ledger(), data.config.offices)
    )


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's totals as of the reporting deadline with the final totals.

    The deadline is noon the next day. Returns one row per date, line and district affected by late-arriving rows.
    """
    data = Dataset(spark, data_dir)
    return delivery.find_late_revisions(data.usable_rows(), data.config.rules)
