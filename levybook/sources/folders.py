"""Read drop folders of raw files into DataFrames shaped like the inbox tables.

Spark's ``binaryFile`` source skips empty files and names that start with ``_`` or ``.``. Both occur
among statements and must be loaded or quarantined, so Spark tasks list and read the files directly.
"""

import os
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook import files
from levybook.errors import NoStatementsError
from levybook.functions.codes import FILE_NAME_PATTERN, STATEMENT_KIND, parse_file_name
from levybook.runtime import checkpoint, spread

# File name of the daily contribution archive.
ARCHIVE_NAME = "ev.83"
# Captures the last date in a folder path, e.g. desk-7/2024-09-02 or bank_date=2024-09-02.
_FOLDER_DATE_PATTERN = r"(?s).*([0-9]{4}-[0-9]{2}-[0-9]{2})"

_LISTING_SCHEMA = "folder string, file_name string, is_folder boolean, size bigint, modified_micros bigint"
_FILES_PER_TASK = 20_000
_BYTES_PER_BATCH = 32 * 1024 * 1024


def _iter_entries(
    filesystem: arrow_fs.FileSystem, folder: str
) -> Iterator[arrow_fs.FileInfo]:
    """Yield a folder's entries, lazily on a local filesystem. For other stores, Arrow only returns a full listing."""
    if isinstance(filesystem, arrow_fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            file_infos = (filesystem.get_file_info(entry.path) for entry in entries)
            yield from (
                info for info in file_infos if info.type != arrow_fs.FileType.NotFound
            )
    else:
        yield from filesystem.get_file_info(arrow_fs.FileSelector(folder))


def _list_batches(
    batches: Iterator[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = files.open_in_task(root_uri)
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            entries = _iter_entries(filesystem, f"{root}/{folder}")
            while file_infos := list(islice(entries, _FILES_PER_TASK)):
                yield pa.record_batch(
                    {
                        "folder": [folder] * len(file_infos),
                        "file_name": [info.base_name for info in file_infos],
                        "is_folder": [
                            info.type == arrow_fs.FileType.Directory
                            for info in file_infos
                        ],
                        "size": [info.size or 0 for info in file_infos],
                        "modified_micros": [
                            (info.mtime_ns or 0) // 1000 for info in file_infos
                        ],
                    }
                )


def needs_content_read(files_df: DataFrame) -> bool:
    """Return whether the file contents still need to be loaded by :func:`with_content`."""
    return "content" not in files_df.columns


def with_content(files_df: DataFrame) -> DataFrame:
    """Replace each raw file's ``location`` with its ``content``. A no-op for inbox tables, which already have it.

    Spark does not push joins below a Python UDF, so call this after every step that filters out files.
    """
    if not needs_content_read(files_df):
        return files_df

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        open_root = cache(files.open_in_task)
        for locations in batches:
            contents, buffered_bytes = [], 0
            for files_read, location in enumerate(locations.to_pylist(), start=1):
                filesystem, root = open_root(location["root"])
                with filesystem.open_input_stream(
                    f"{root}/{location['path']}", compression=None
                ) as stream:
                    contents.append(stream.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or files_read == len(locations):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    return files_df.withColumn("content", read_files("location")).drop("location")


def _relative_path() -> Column:
    return F.concat_ws("/", F.nullif(F.col("folder"), F.lit("")), "file_name")


class DropFolder:
    """A snapshot of a directory tree of statements and archives, taken at construction time.

    Spark tasks list the tree one level at a time. The listing is checkpointed so that every step of a run
    sees the same files. A file's ID is a hash of its path relative to the root, and its arrival time is
    its modification time. Rows have a ``location`` instead of ``content``; see :func:`with_content`.
    """

    def __init__(self, spark: SparkSession, root: str, year: int):
        if not files.exists(spark, root):
            raise NoStatementsError(f"The inbox {root} does not exist.")
        self._root_uri = files.qualify_path(spark, root)
        self._year = year
        path = _relative_path()

        level_dfs = []
        folders_df = spark.range(1).select(F.lit("").alias("folder"))
        while not folders_df.isEmpty():
            level_df = spread(folders_df, "folder").mapInArrow(
                partial(_list_batches, root_uri=self._root_uri), _LISTING_SCHEMA
            )
            level_dfs.append(checkpoint(level_df))
            folders_df = level_dfs[-1].filter("is_folder").select(path.alias("folder"))

        self._listing = (
            reduce(DataFrame.unionByName, level_dfs)
            .filter(~F.col("is_folder"))
            .select(
                F.xxhash64(path).alias("file_id"),
                "folder",
                "file_name",
                F.timestamp_micros("modified_micros")
                .cast("timestamp_ntz")
                .alias("received_at"),
                F.struct(
                    F.lit(self._root_uri).alias("root"),
                    path.alias("path"),
                    "size",
                    "modified_micros",
                ).alias("location"),
            )
        )

    def _dealt(self, listing_df: DataFrame) -> DataFrame:
        num_partitions = max(
            listing_df.sparkSession.sparkContext.defaultParallelism,
            listing_df.count() // _FILES_PER_TASK,
        )
        return listing_df.repartition(num_partitions, "file_id")

    def statement_files(self) -> DataFrame:
        """Return the files that match the statement file name pattern. Other files are never opened."""
        return self._dealt(
            self._listing.filter(F.col("file_name").rlike(FILE_NAME_PATTERN))
        )

    def contribution_archives(self) -> DataFrame:
        """Return the archives, dated from the folder path or, failing that, the latest statement in the same folder."""
        name_fields = parse_file_name(F.col("file_name"), self._year)
        statement_dates_df = (
            self._listing.filter(name_fields["kind"] == STATEMENT_KIND)
            .groupBy("folder")
            .agg(F.max(name_fields["bank_date"]).alias("statement_date"))
        )
        folder_date = F.regexp_extract("folder", _FOLDER_DATE_PATTERN, 1).try_cast(
            "date"
        )
        archives_df = self._listing.filter(F.col("file_name") == ARCHIVE_NAME).join(
            statement_dates_df, "folder", "left"
        )
        return self._dealt(archives_df).select(
            F.col("file_id").alias("archive_id"),
            "folder",
            F.coalesce(folder_date, "statement_date").alias("bank_date"),
            "received_at",
            "location",
        )
