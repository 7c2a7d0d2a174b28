"""Temporary storage for corpus-sized intermediate tables, which must be cleaned up when their operator finishes."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from levybook import files
from levybook.runtime import new_temp_path, get_shared_folder, temporary_setting

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 16 * 1024 * 1024

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in the shared folder. They are valid until the context exits."""
    with files.temporary_folder(
        spark, f"{get_shared_folder(spark)}/levybook"
    ) as folder:
        yield lambda df: _materialize_to_parquet(df, f"{folder}/{uuid.uuid4().hex}")


def keep(df: DataFrame) -> DataFrame:
    """Materialize a result in the shared folder so that it stays valid after its scratch tables are deleted."""
    return _materialize_to_parquet(df, new_temp_path(df.sparkSession, "result"))


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Once the table is written, its upstream shuffle files are no longer needed for fault recovery.
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, True):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
