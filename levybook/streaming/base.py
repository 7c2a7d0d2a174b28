"""Base class for the streaming jobs.

Late-arriving payments must still be counted, so no job uses a watermark. Spark's state store is therefore
used only where the keys are bounded by the calendar and the configuration; state that grows with the data
is kept in stored tables instead. Every write is tagged with its micro-batch ID, so writes are idempotent
when Spark replays a batch after a restart.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from levybook.configuration import Configuration
from levybook.runtime import checkpoint, temporary_setting
from levybook.sinks.stored_table import StoredTable
from levybook.sources.tables import SCHEMAS

# By default, Spark ignores files that are more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Watches a folder for Parquet files of the ``source`` table and writes its outputs to ``<out>/<name>``."""

    name: ClassVar[str]
    source: ClassVar[str]
    # Whether :meth:`transform` aggregates, in which case each micro-batch contains the updated groups.
    stateful: ClassVar[bool] = False

    def __init__(self, config: Configuration, out: str):
        self.spark, self.config, self.out = config.spark, config, f"{out}/{self.name}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally. The output is passed to :meth:`store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(
        self,
        folder: str,
        *,
        available_now: bool = False,
        batch_bytes: int | None = None,
        state_partitions: int | None = None,
        file_pattern: str = "*",
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        ``available_now`` stops the query once the existing files are processed, and ``batch_bytes`` splits a
        backlog into several micro-batches. ``state_partitions`` is fixed on the first run and defaults to one
        per core. Files whose names do not match ``file_pattern`` are left for a later run.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).options(
            recursiveFileLookup=True,
            pathGlobFilter=file_pattern,
            maxFileAge=_MAX_FILE_AGE,
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        writer = (
            self.transform(reader.parquet(folder))
            .writeStream.outputMode("update" if self.stateful else "append")
            .option("checkpointLocation", f"{self.out}/checkpoint")
            .foreachBatch(self._process)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        if not self.stateful:
            return writer.start()
        # Use few state partitions: each one writes files in every batch, and the state is small by design.
        state_partitions = (
            state_partitions or self.spark.sparkContext.defaultParallelism
        )
        with temporary_setting(
            self.spark, "spark.sql.shuffle.partitions", state_partitions
        ):
            return writer.start()

    def work_off(self, folder: str) -> None:
        """Process all new files in ``folder``, blocking until the query finishes."""
        self.start(folder, available_now=True).awaitTermination()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store. That must happen exactly once, even if the batch is already stored.
        self.store(checkpoint(batch_df) if self.stateful else batch_df, batch_id)

    def _summary_table(self, name: str, partition_by: str = "month") -> StoredTable:
        return StoredTable(
            self.spark, f"{self.out}/{name}", partition_by, small_partitions=True
        )
