"""Incrementally maintain stored line totals without recomputing the full history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.configuration import Configuration
from levybook.functions.dates import is_in_dates, month_start
from levybook.operators.digest import InboxDigest
from levybook.operators.ledger import usable_rows
from levybook.operators.rules import line_totals
from levybook.runtime import collect_distinct_dates, stage, run_concurrently
from levybook.sinks import quarantine
from levybook.sinks.merges import merge_aggregates
from levybook.sinks.stored_table import StoredTable
from levybook.sources import statements


class InboxTotals:
    """Line totals for a growing inbox. Each run rebuilds only the dates affected by new files."""

    def __init__(self, config: Configuration, out: str, year: int):
        self._config = config
        self._out = out
        self._year = year
        self.totals = StoredTable(
            config.spark, f"{out}/inbox_totals", "bank_date", small_partitions=True
        )
        self.seen_files = StoredTable(config.spark, f"{out}/seen_files")

    def refresh(self, files: DataFrame, run_no: int | None = None) -> set[date]:
        """Update the totals from the full current inbox and return the dates that were rebuilt.

        If ``run_no`` is omitted, runs that find new files are numbered from 1.
        """
        statements_df = statements.select_statements(
            files, self._config.offices, self._year
        )
        # A file overwritten in a drop folder keeps its id but gets a new arrival time.
        delivery_key = ["file_id", "received_at"]
        new_files_df = statements_df.select(*delivery_key, "bank_date")
        if self.seen_files.version:
            new_files_df = new_files_df.join(
                self.seen_files.read().select(*delivery_key), delivery_key, "left_anti"
            )
        new_files_df = stage(new_files_df)
        new_file_dates = collect_distinct_dates(new_files_df)
        if not new_file_dates:
            return set()

        affected_df = statements_df.filter(
            is_in_dates("bank_date", new_file_dates - {None})
            | F.col("bank_date").isNull()
        )
        digest = InboxDigest(statements.triage(affected_df), self._config.rules)
        rebuilt_dates = collect_distinct_dates(
            new_files_df.join(
                digest.refusals().select("file_id"), "file_id", "left_anti"
            )
        )
        run_no_col = F.lit(run_no or self.seen_files.version + 1).alias("run_no")
        totals_df = (
            digest.line_totals()
            .filter(is_in_dates("bank_date", rebuilt_dates))
            .select("*", run_no_col)
        )
        run_concurrently(
            self._config.spark,
            lambda: quarantine.add(digest.refusals(), self._out, quarantine.STATEMENTS),
            lambda: self.totals.replace(totals_df, rebuilt_dates),
        )
        # Mark files as processed last, so a run that fails before this point can simply be retried.
        self.seen_files.append(new_files_df.select("*", run_no_col))
        return rebuilt_dates

    def read(self) -> DataFrame:
        """Return the stored totals, with the ``run_no`` that last wrote each date."""
        if self.totals.version:
            return self.totals.read()
        schema = "bank_date date, line_code string, district int, value decimal(38,6), run_no int"
        return self._config.spark.createDataFrame([], schema)


class LedgerTotals:
    """Line totals for a ledger that arrives in numbered batches. Each batch is applied exactly once."""

    def __init__(self, config: Configuration, out: str):
        self._config = config
        self.totals = StoredTable(
            config.spark, f"{out}/ledger_totals", "month", small_partitions=True
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch. Its totals and id are committed atomically, so it is never partially applied."""
        batch_totals_df = line_totals(
            usable_rows(batch_df, self._config.offices), self._config.rules
        )
        merge_aggregates(
            self.totals,
            batch_totals_df.withColumns(
                {
                    "month": month_start(),
                    "first_batch": F.lit(batch_id),
                    "last_batch": F.lit(batch_id),
                }
            ),
            ["month", "bank_date", "line_code", "district"],
            {"value": F.sum, "first_batch": F.min, "last_batch": F.max},
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.totals.read().drop("month")
