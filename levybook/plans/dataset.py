"""Access to the input tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from levybook import files
from levybook.configuration import Configuration
from levybook.jobs.loading import LEDGER, read_ledger
from levybook.operators.ledger import usable_rows
from levybook.operators.rules import line_totals
from levybook.runtime import new_temp_path
from levybook.sources import archives, statements
from levybook.sources.tables import read_table, table_path

# File names do not include a year, so the named queries default to this one.
INBOX_YEAR = 2024


class Dataset:
    """Reads the inbox, archives, ledger history and configuration from a single folder.

    ``config`` overrides the configuration folder.
    """

    def __init__(self, spark: SparkSession, folder: str, config: str | None = None):
        self.spark, self.folder = spark, folder
        self.config = Configuration(spark, config or folder)

    def inbox(self) -> DataFrame:
        return read_table(self.spark, self.folder, "statement_files")

    def archives(self) -> DataFrame:
        return read_table(self.spark, self.folder, "contribution_archives")

    def ledger(self) -> DataFrame:
        """Read the ``ledger_records`` table if it exists, otherwise the ledger loaded from statements."""
        records_path = table_path(self.folder, "ledger_records")
        return read_ledger(
            self.spark,
            (
                records_path
                if files.exists(self.spark, records_path)
                else f"{self.folder}/{LEDGER}"
            ),
        )

    def usable_rows(self) -> DataFrame:
        return usable_rows(self.ledger(), self.config.offices)

    def line_totals(self) -> DataFrame:
        return line_totals(self.usable_rows(), self.config.rules)

    def selected_statements(self, year: int) -> DataFrame:
        return statements.select_statements(self.inbox(), self.config.offices, year)

    def statement_records(self, year: int) -> DataFrame:
        return statements.records(statements.triage(self.selected_statements(year)))

    def triaged_archives(self, *, with_payments: bool = False) -> DataFrame:
        return archives.triage(
            self.archives(),
            self.config.districts_by_office,
            with_payments=with_payments,
        )


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return ``out`` if set, otherwise a new shared temporary folder for the query's output."""
    return out or new_temp_path(spark, "output")
