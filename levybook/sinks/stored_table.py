"""Parquet tables with atomic commits, so an interrupted write cannot corrupt them.

Spark's overwrite modes delete before they write, and skip a partition whose new content is empty. These
jobs must overwrite date partitions, possibly with no rows, and merge into tables that they also read.
Each write therefore goes to its own folder and becomes visible only once a small commit file lists it::

    <table>/data/write=<id>/bank_date=2024-09-02/part-*.parquet
    <table>/commits/0000000007.json

Files are never modified or deleted. Folders not listed in the latest commit are obsolete. Once a partition
has many appended folders they are compacted into one, which keeps commit files small in long-running streams.
"""

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from levybook import files
from levybook.errors import StorageError
from levybook.runtime import spread, temporary_setting

logger = logging.getLogger(__name__)

Partitions = Collection[date | int | None]

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_FOLDERS_PER_MERGE = 16
# Appears in a folder name once per compaction of its rows, so the count is the folder's compaction level.
_MERGED_MARKER = "m"


def _parse_partition_value(folder: str) -> date | int | None:
    value = folder.rpartition("=")[2]
    return (
        None
        if value == _NULL_PARTITION
        else int(value) if value.isdecimal() else date.fromisoformat(value)
    )


def _add_batch_to_ranges(ranges: list[list[int]], batch: int) -> list[list[int]]:
    """Add a batch ID to inclusive ranges, merging adjacent ones so the list stays small in long-running streams."""
    merged_ranges: list[list[int]] = []
    for first, last in sorted([*ranges, [batch, batch]]):
        if merged_ranges and merged_ranges[-1][1] + 1 == first:
            merged_ranges[-1][1] = last
        else:
            merged_ranges.append([first, last])
    return merged_ranges


class StoredTable:
    """A table snapshot taken at construction, plus writes made through this instance. Supports a single writer.

    ``partition_by`` names a date or bucket number column. Large partitions are split across several tasks,
    unless ``small_partitions`` indicates that each is only the size of a report. Writes with a ``batch``
    ID are idempotent: writing an already committed batch is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        *,
        small_partitions: bool = False,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._small_partitions = small_partitions
        self._sort_by = sort_by
        self._state = {"version": 0, "folders": [], "batches": []}
        if latest_version := files.find_latest_version(spark, self._commit):
            self._state = json.loads(
                files.read_text(spark, self._commit(latest_version))
            )

    def _commit(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist yet."""
        return self._state["version"]

    @property
    def partitions(self) -> set[date | int | None]:
        """The values of the non-empty partitions."""
        return {_parse_partition_value(folder) for folder in self._state["folders"]}

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values in ``df``. Dates and buckets are low-cardinality, so this is safe."""
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def has_batch(self, batch: int | None) -> bool:
        return batch is not None and any(
            first <= batch <= last for first, last in self._state["batches"]
        )

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.version:
            raise StorageError(f"Nothing has been stored in {self.path}.")
        return self._read(
            [
                f
                for f in self._state["folders"]
                if partitions is None or _parse_partition_value(f) in partitions
            ]
        )

    def _read(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        # Spark defaults to one listing task per folder, whose overhead far exceeds the cost of the listing itself.
        with temporary_setting(
            self.spark,
            _LISTING_PARALLELISM_SETTING,
            self.spark.sparkContext.defaultParallelism,
        ):
            return reader.parquet(
                *[f"{self.path}/data/{folder}" for folder in folders]
            ).select(*schema.names)

    def obsolete_folders(self) -> list[str]:
        """List folders with superseded or uncommitted data. They are safe to delete while no job uses the table."""
        write_dirs = files.list_names(self.spark, f"{self.path}/data")
        existing = {
            folder
            for write_dir in write_dirs
            for folder in self._partition_folders(write_dir) or [write_dir]
        }
        return [
            f"{self.path}/data/{folder}"
            for folder in sorted(existing.difference(self._state["folders"]))
        ]

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        self._write(df, self._state["folders"], batch)

    def overwrite(self, df: DataFrame, batch: int | None = None) -> None:
        self._write(df, [], batch)

    def replace(
        self, df: DataFrame, partitions: Partitions, batch: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, clearing any for which ``df`` has no rows."""
        self._write(
            df,
            [
                f
                for f in self._state["folders"]
                if _parse_partition_value(f) not in partitions
            ],
            batch,
        )

    def _write(
        self, df: DataFrame, retained_folders: list[str], batch: int | None
    ) -> None:
        if self.has_batch(batch):
            return
        if retained_folders and set(df.schema.toNullable()) != set(
            StructType.fromJson(self._state["schema"])
        ):
            raise StorageError(
                f"The columns {df.schema.simpleString()} are not those stored in {self.path}."
            )
        state = {
            "version": self.version + 1,
            "schema": df.schema.toNullable().jsonValue(),
            "folders": self._merged(retained_folders) + self._write_folders(df),
            "batches": (
                self._state["batches"]
                if batch is None
                else _add_batch_to_ranges(self._state["batches"], batch)
            ),
        }
        files.create_text(self.spark, self._commit(state["version"]), json.dumps(state))
        self._state = state
        logger.info("Committed version %d of %s", self.version, self.path)

    def _merged(self, folders: list[str]) -> list[str]:
        """Compact each partition's folders with others at the same compaction level, to limit write amplification."""
        tiers = defaultdict(list)
        to_compact = defaultdict(list)
        for folder in folders:
            write_dir, _, partition = folder.partition("/")
            tiers[write_dir.count(_MERGED_MARKER), partition].append(folder)
        for key in [
            key for key, group in tiers.items() if len(group) >= _FOLDERS_PER_MERGE
        ]:
            to_compact[key[0] + 1] += tiers.pop(key)
        compacted = [
            self._write_folders(self._read(group), level)
            for level, group in to_compact.items()
        ]
        return [folder for group in (*compacted, *tiers.values()) for folder in group]

    def _write_folders(self, df: DataFrame, compaction_level: int = 0) -> list[str]:
        write_dir = f"write={_MERGED_MARKER * compaction_level}v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        partition_cols = [self.partition_by] if self.partition_by else []
        output_df = (
            spread(df, *partition_cols)
            if self._small_partitions
            else df.hint("rebalance", *partition_cols)
        )
        if self._sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *self._sort_by)
        output_df.write.parquet(
            f"{self.path}/data/{write_dir}", partitionBy=self.partition_by
        )
        return self._partition_folders(write_dir) if self.partition_by else [write_dir]

    def _partition_folders(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/data/{write_dir}")
            if "=" in name
        ]
