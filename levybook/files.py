"""File system utilities for shared storage.

Functions that take a SparkSession use its Hadoop file systems and credentials. Python tasks have no
JVM access, so they reach the same storage through :func:`open_in_task`.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from levybook.errors import StorageError

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves to the same location on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def get_total_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_latest_version(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Return the latest version among files numbered consecutively from 1, or 0 if there are none.

    Uses exponential search to avoid a directory listing.
    """
    upper_bound = 1
    while exists(spark, path_of(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda v: not exists(spark, path_of(v)),
        )
        - 1
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet.

    Not safe as a lock: where rename overwrites, as on object stores, two concurrent writers can both succeed.
    """
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise StorageError(
            f"Cannot create {target}; has another writer done so already?"
        )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, which must not exist yet."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def open_in_task(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from :func:`qualify_path`."""
    scheme, rest = uri.split(":", 1)
    return arrow_fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def write_atomically_in_task(
    folder_uri: str, name: str, content: bytes | pa.Buffer
) -> None:
    """Write to a hidden temporary file and rename it, so that the write is atomic and safe to retry."""
    fs, folder = open_in_task(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{folder}/{name}")
