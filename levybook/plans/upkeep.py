"""End-to-end scenarios for the table maintenance jobs: reruns, incremental merges, backfills and compaction."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from levybook.functions.dates import received_between
from levybook.jobs.backfill import backfill, rebuild_reports
from levybook.jobs.ledger_upkeep import MergedLedger, compact_ledger
from levybook.jobs.loading import StatementLoad, read_ledger
from levybook.jobs.totals import InboxTotals, LedgerTotals
from levybook.plans.dataset import INBOX_YEAR, Dataset, resolve_output_folder
from levybook.sources.inbox import open_inbox

# Arrival time range (start, end) of each batch of the ledger history.
BATCH_PERIODS = {
    1: (None, datetime(2024, 7, 1)),
    2: (datetime(2024, 7, 1), datetime(2024, 8, 1)),
    3: (datetime(2024, 8, 1), datetime(2024, 9, 1)),
    4: (datetime(2024, 9, 1), None),
}


def late_file_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR,
    first_run_at: datetime = datetime(2024, 11, 15, 8),
) -> DataFrame:
    """Store the inbox totals as of ``first_run_at``, then recompute only the dates affected by late-arriving files.

    Returns the stored line totals, where ``run_no`` identifies the run that last wrote each date.
    """
    dataset = Dataset(spark, data_dir)
    totals = InboxTotals(dataset.config, resolve_output_folder(spark, out), year)
    totals.refresh(
        dataset.inbox().filter(received_between(None, first_run_at)), run_no=1
    )
    totals.refresh(dataset.inbox(), run_no=2)
    return totals.read()


def line_totals_incremental_merge(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Build line totals incrementally from four ledger batches, replaying the third to simulate a restart.

    Returns the stored totals, with the first and last batch that contributed to each.
    """
    dataset = Dataset(spark, data_dir)
    totals = LedgerTotals(dataset.config, resolve_output_folder(spark, out))
    for batch in (1, 2, 3, 3, 4):
        totals.add_batch(
            dataset.ledger().filter(received_between(*BATCH_PERIODS[batch])), batch
        )
    return totals.read()


def report_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    stop_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Backfill the report for every date from the ledger history, stopping once and resuming.

    Returns the stored main and footer rows, where ``attempt`` identifies the attempt that completed each date.
    """
    dataset = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    backfill(dataset.ledger(), dataset.config, out, stop_before)
    return backfill(dataset.ledger(), dataset.config, out).read()


def loaded_ledger_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    out: str | None = None,
    year: int = INBOX_YEAR,
    first_run_at: datetime = datetime(2024, 11, 15, 8),
) -> DataFrame:
    """Load statement files into a ledger in two runs, then build daily and monthly reports from that ledger alone.

    Returns the stored main and footer rows of each ``period``, with its statement count and as-of time.
    """
    config = Dataset(spark, data_dir).config
    out = resolve_output_folder(spark, out)
    files_df = open_inbox(spark, inbox or data_dir, year).statement_files()
    loader = StatementLoad(config, out, year)
    loader.run(files_df.filter(received_between(None, first_run_at)))
    return rebuild_reports(
        read_ledger(spark, loader.run(files_df).path), config, out
    ).read()


def ledger_statement_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    year: int = INBOX_YEAR,
) -> DataFrame:
    """Upsert the inbox into a copy of the ledger, inserting new statements and replacing reissued ones.

    Returns a summary of the merged table by date, office and budget, showing whether rows were ``kept``,
    ``replaced`` or ``inserted``.
    """
    dataset = Dataset(spark, data_dir)
    merged_ledger = MergedLedger(dataset.config, resolve_output_folder(spark, out))
    merged_ledger.start_from(dataset.ledger())
    merged_ledger.merge(dataset.inbox(), year)
    return merged_ledger.summary()


def ledger_compaction(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Compact the ledger history by removing replayed and invalid rows, accounting for every input row.

    Returns row counts and amounts by office and outcome: ``kept``, ``replay`` or the quarantine reason.
    """
    dataset = Dataset(spark, data_dir)
    return compact_ledger(
        dataset.ledger(), dataset.config, resolve_output_folder(spark, out)
    )
