"""Backfill daily and monthly reports from the ledger history."""

from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.configuration import Configuration
from levybook.functions.dates import is_in_dates, month_start
from levybook.operators.ledger import usable_rows, with_rejection_reason
from levybook.operators.report import build_rounded_report
from levybook.runtime import checkpoint, collect_distinct_dates, run_concurrently
from levybook.sinks import quarantine
from levybook.sinks.stored_table import StoredTable


def backfill(
    ledger: DataFrame,
    config: Configuration,
    output_dir: str,
    stop_before: date = date.max,
    dates_per_step: int = 366,
) -> StoredTable:
    """Build the unfinished dates before ``stop_before`` into ``<out>/daily_reports``, oldest first.

    A date is finished once a commit of that table lists it, which a half-written one never is. There
    is a commit every ``dates_per_step`` dates, so a stop loses no more work than that. Each row
    carries the number of the ``attempt`` that finished it.
    """
    reports = StoredTable(
        config.spark, f"{output_dir}/daily_reports", "bank_date", small_partitions=True
    )
    bank_date = F.col("bank_date")
    is_pending = ~is_in_dates("bank_date", reports.partitions) & (
        bank_date < F.lit(stop_before)
    )
    rejected_df = with_rejection_reason(
        ledger.filter(is_pending | bank_date.isNull()), config.offices
    ).dropna(subset="reason")
    # Quarantine rejected rows first: once a date is committed, its rows are never reprocessed.
    pending_dates, styled_rows, _ = run_concurrently(
        config.spark,
        lambda: sorted(collect_distinct_dates(ledger.filter(is_pending))),
        lambda: checkpoint(config.styled_rows),
        lambda: quarantine.add(rejected_df, output_dir, quarantine.LEDGER_ROWS),
    )

    # Each attempt uses its number as the batch ID of its first commit, so the next attempt can derive its own.
    attempt = next(batch_id for batch_id in count(1) if not reports.has_batch(batch_id))
    for offset in range(0, max(len(pending_dates), 1), dates_per_step):
        batch_df = ledger.filter(
            is_in_dates("bank_date", pending_dates[offset : offset + dates_per_step])
        )
        report_df = build_rounded_report(
            usable_rows(batch_df, config.offices),
            config.rules,
            styled_rows,
            config.columns,
        )
        reports.append(
            report_df.withColumn("attempt", F.lit(attempt)),
            batch=None if offset else attempt,
        )
    return reports


def rebuild_reports(
    ledger: DataFrame, config: Configuration, output_dir: str
) -> StoredTable:
    """Overwrite ``<output_dir>/period_reports`` with a report for every ``day`` and ``month`` in the ledger.

    Each row also includes the period's statement count (``statements``) and latest arrival time (``as_of``).
    """
    day, month = (
        F.struct(F.lit(period).alias("period"), start.alias("period_start"))
        for period, start in (("day", F.col("bank_date")), ("month", month_start()))
    )
    exploded_df = usable_rows(ledger, config.offices).withColumn(
        "span", F.explode(F.array(day, month))
    )
    stats_df = exploded_df.groupBy("span").agg(
        F.count_distinct("statement_id").alias("statements"),
        F.max("received_at").alias("as_of"),
    )
    report_df = build_rounded_report(
        exploded_df, config.rules, config.styled_rows, config.columns, "span"
    ).join(stats_df, "span")
    reports = StoredTable(config.spark, f"{output_dir}/period_reports")
    reports.overwrite(report_df.select("span.*", "*").drop("span"))
    return reports
