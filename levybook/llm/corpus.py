"""Corpus table reader, document keys and tokenization patterns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

KEY_COLUMNS = ["key_id", "key_sum"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(folder, table))


def key_columns(documents: DataFrame) -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions, a non-null key that distinguishes rows with the same id but different text."""
    key_id = F.coalesce(
        documents["doc_id"].cast("bigint"), F.xxhash64(documents["text"])
    )
    return [key_id.alias("key_id"), F.hash(documents["text"]).alias("key_sum")]


def key_join_condition(documents: DataFrame, keyed_df: DataFrame) -> list[Column]:
    """Build the condition that joins documents, regardless of their other columns, to a DataFrame with ``KEY_COLUMNS``."""
    return [
        column == keyed_df[name]
        for column, name in zip(key_columns(documents), KEY_COLUMNS, strict=True)
    ]
