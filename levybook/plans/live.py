"""Queries that replay a stored table through a streaming job in several batches, with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from levybook.configuration import Configuration
from levybook.plans.dataset import INBOX_YEAR, resolve_output_folder
from levybook.streaming import inbox, ledger
from levybook.streaming.replay import replay


def stream_statement_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR
) -> DataFrame:
    """Append each incoming statement to the ledger exactly once, and return totals of the stored records."""
    return replay(
        inbox.StatementIngest(
            Configuration(spark, data_dir), resolve_output_folder(spark, out), year
        ),
        data_dir,
    )


def stream_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR
) -> DataFrame:
    """Update the daily revenue report as statements arrive, avoiding manual reruns."""
    return replay(
        inbox.LiveReport(
            Configuration(spark, data_dir), resolve_output_folder(spark, out), year
        ),
        data_dir,
    )


def stream_latest_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR
) -> DataFrame:
    """Track the latest version of every statement as resubmissions and corrections arrive.

    ``correction`` is the difference between the totals of the latest and first versions.
    """
    return replay(
        inbox.LatestStatements(
            Configuration(spark, data_dir), resolve_output_folder(spark, out), year
        ),
        data_dir,
    )


def stream_budget_pairing(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR
) -> DataFrame:
    """Track whether each office has delivered both budgets' statements for a day, as files arrive.

    ``status`` is ``state_only`` or ``local_only`` until both arrive, then ``on_time`` or ``late`` relative to a
    deadline of noon the next day.
    """
    return replay(
        inbox.BudgetPairing(
            Configuration(spark, data_dir), resolve_output_folder(spark, out), year
        ),
        data_dir,
    )


def stream_contribution_total(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Update daily social contribution totals per district as archives arrive."""
    return replay(
        inbox.ContributionTotals(
            Configuration(spark, data_dir), resolve_output_folder(spark, out)
        ),
        data_dir,
    )


def stream_line_totals(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain line totals over a stream of ledger records, deduplicating replayed records."""
    return replay(
        ledger.LiveLineTotals(
            Configuration(spark, data_dir), resolve_output_folder(spark, out)
        ),
        data_dir,
    )


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Aggregate incoming ledger records by hourly window and district, with late and unparseable volumes."""
    return replay(
        ledger.ArrivalWindows(
            Configuration(spark, data_dir), resolve_output_folder(spark, out)
        ),
        data_dir,
    )


def stream_unmatched_code_alerts(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Emit one alert for each code with incoming amounts that match no rule.

    Returns each unmatched budget and code, with when and where it was first seen and its cumulative amount.
    """
    return replay(
        ledger.UnmatchedCodeAlerts(
            Configuration(spark, data_dir), resolve_output_folder(spark, out)
        ),
        data_dir,
    )
