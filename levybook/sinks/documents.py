"""Publish documents with explicit file names, which Spark's built-in writers do not support."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from levybook import files


def _write_batches(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            files.write_atomically_in_task(folder_uri, file_name, content.as_buffer())
        yield batch.select(["file_name"])


def publish(documents_df: DataFrame, folder: str) -> int:
    """Write each row's binary ``content`` to ``folder`` as ``file_name``, and return the number of files written.

    Each document is written to a hidden file and then atomically renamed, so readers never see a
    partial document and task retries are idempotent.
    """
    spark = documents_df.sparkSession
    files.make_directory(spark, folder)
    write_fn = partial(_write_batches, folder_uri=files.qualify_path(spark, folder))
    return (
        documents_df.select("file_name", "content")
        .mapInArrow(write_fn, "file_name string")
        .count()
    )
