"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = "size count content words key_id key_sum row row_no draw first cut group shard start score".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate random words, some accented, varied enough that texts do not share shingles by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeghiklmnoprstuéß", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: Iterable[Row],
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that collide with internal column names."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array(
            [None] * len(rows) if sources is None else sources, pa.string()
        ),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.withColumns(
        {
            "n_chars": F.length("text"),
            **{name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES},
        }
    )
