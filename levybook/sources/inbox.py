"""Open an inbox stored either as two Parquet tables or as folders of raw files."""

from pyspark.sql import DataFrame, SparkSession

from levybook import files
from levybook.sources.folders import DropFolder
from levybook.sources.tables import SCHEMAS, read_table, table_path

_INBOX_TABLE_NAMES = ("statement_files", "contribution_archives")


class InboxTables:
    """Reads the inbox tables from a folder. A missing table, such as the archives on some days, is read as empty."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _read(self, name: str) -> DataFrame:
        if files.exists(self._spark, table_path(self._folder, name)):
            return read_table(self._spark, self._folder, name)
        return self._spark.createDataFrame([], SCHEMAS[name])

    def statement_files(self) -> DataFrame:
        return self._read("statement_files")

    def contribution_archives(self) -> DataFrame:
        return self._read("contribution_archives")


def open_inbox(spark: SparkSession, folder: str, year: int) -> InboxTables | DropFolder:
    """Open the inbox tables in ``folder`` if any exist; otherwise treat it as a drop folder of raw files."""
    if any(
        files.exists(spark, table_path(folder, name)) for name in _INBOX_TABLE_NAMES
    ):
        return InboxTables(spark, folder)
    return DropFolder(spark, folder, year)
