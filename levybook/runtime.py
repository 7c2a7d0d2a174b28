"""Spark execution helpers for checkpointing, staging and size-aware broadcasting."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from itertools import accumulate
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from levybook import files
from levybook.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
LOOKUP_LIMIT_BYTES = 32 * 1024 * 1024

_setting_locks: dict[str, threading.Lock] = {}

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder for intermediate results, which survives executor loss.

    The folder is configured by ``spark.checkpoint.dir``. The setting is optional only for local
    sessions, which fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="levybook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/levybook/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, for reuse or to truncate lineage in a loop."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so downstream steps get pruning and accurate size statistics."""
    folder = new_temp_path(frame.sparkSession, "stage")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def broadcast_if_small(
    frame: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a config DataFrame if its input files fit within ``limit_bytes``.

    Above the limit, or with no input files to measure, the join strategy is left to Spark, which
    shuffles and handles skewed keys adaptively.
    """
    return F.broadcast(frame) if _has_small_files(frame, limit_bytes) else frame


def _has_small_files(frame: DataFrame, limit_bytes: int) -> bool:
    return bool(frame.inputFiles()) and _files_within_limit(frame, limit_bytes)


def _files_within_limit(frame: DataFrame, limit_bytes: int) -> bool:
    running_totals = accumulate(
        files.size(frame.sparkSession, unquote(path)) for path in frame.inputFiles()
    )
    return all(total <= limit_bytes for total in running_totals)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Estimate the in-memory size of ``frame``, including its strings, arrays and maps."""
    row_bytes = _estimate_value_bytes(F.struct("*"), frame.schema)
    return frame.agg(F.coalesce(F.sum(row_bytes), F.lit(0))).first()[0]


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's size as eight bytes, as in Spark's row format, plus any variable-length data."""
    zero = F.lit(0).cast("bigint")
    if isinstance(dtype, StringType | BinaryType):
        size = F.octet_length(value)
    elif isinstance(dtype, StructType):
        size = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            zero,
        )
    elif isinstance(dtype, ArrayType):
        size = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, MapType):
        keys_type = ArrayType(dtype.keyType)
        vals_type = ArrayType(dtype.valueType)
        size = _estimate_value_bytes(
            F.map_keys(value), keys_type
        ) + _estimate_value_bytes(F.map_values(value), vals_type)
    else:
        size = zero
    return F.coalesce(size, zero) + 8


def prepare_lookup(
    frame: DataFrame, limit_bytes: int = LOOKUP_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint a computed DataFrame for a join, and broadcast it if its estimated size is within the limit.

    Above the limit, the checkpoint ensures both join inputs come directly from a shuffle, which Spark's
    skew join optimization requires. Joining an aggregate on its own grouping keys would prevent that.
    """
    lookup_df = checkpoint(frame)
    return (
        F.broadcast(lookup_df)
        if estimate_size_bytes(lookup_df) <= limit_bytes
        else lookup_df
    )


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores. Each key's group must be bounded in size.

    Use this for small but compute-heavy data, which Spark would otherwise coalesce into a single task.
    """
    return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *keys)


def with_grid(
    frame: DataFrame,
    name: str,
    grid: DataFrame,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add the config rows of ``grid`` to each row of ``frame`` as a sorted array of structs in column ``name``.

    The grid's size is checked before it is aggregated. Above the limit, it is hashed into buckets of roughly
    ``limit_bytes`` each, and every row of ``frame`` is replicated once per bucket.
    """
    grid_array = F.sort_array(F.collect_list(F.struct(*grid.columns))).alias(name)
    num_buckets = (
        1
        if _has_small_files(grid, limit_bytes)
        else -(-estimate_size_bytes(grid) // limit_bytes)
    )
    if num_buckets <= 1:
        return frame.withColumn(name, grid.agg(grid_array).scalar())
    buckets_df = grid.groupBy(
        F.pmod(F.hash(*grid.columns), F.lit(num_buckets)).alias("grid_part")
    ).agg(grid_array)
    replicated_df = frame.withColumn(
        "grid_part", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return replicated_df.join(buckets_df, "grid_part").drop("grid_part")


def sorted_dates_array(frame: DataFrame, column: str = "bank_date") -> Column:
    """Return a column's distinct dates as a sorted array. Dates are low-cardinality, so the array stays small."""
    return frame.agg(F.sort_array(F.collect_set(column))).scalar()


def collect_config_rows(
    frame: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> list[Row]:
    """Collect a config table to the driver, raising if its input files exceed ``limit_bytes``."""
    if not _files_within_limit(frame, limit_bytes):
        raise ConfigurationError(
            f"The table of {', '.join(frame.columns)} has more than {limit_bytes} bytes."
        )
    return frame.collect()


def collect_distinct_dates(
    frame: DataFrame, column: str = "bank_date"
) -> set[date | None]:
    """Collect a column's distinct dates to the driver. Dates are low-cardinality, so the result stays small."""
    return {row[0] for row in frame.select(column).distinct().collect()}


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: int | bool
) -> Iterator[None]:
    """Temporarily override a Spark tuning setting that has no per-call option."""
    with _setting_locks.setdefault(key, threading.Lock()):
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
