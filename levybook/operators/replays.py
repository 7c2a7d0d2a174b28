"""Bitmap-based detection of replayed ledger records, without shuffling the records themselves.

Each record maps to one bit in a 64-bit word of its statement's bitmap. There are far fewer words
than records, and they identify the few statements that contain duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.functions.money import or_zero
from levybook.runtime import prepare_lookup

BITMAP_WORD_KEY = ["arrival_day", "statement_id", "word_no"]


def with_bitmap_position(rows: DataFrame) -> DataFrame:
    """Add the :data:`BITMAP_WORD_KEY` columns and ``bit``, the record's bitmask within that word."""
    return rows.withColumns(
        {
            "arrival_day": F.col("received_at").cast("date"),
            "word_no": F.shiftright("record_no", 6),
            "bit": F.expr("shiftleft(1L, record_no & 63)"),
        }
    )


def build_bitmap_words(rows: DataFrame) -> DataFrame:
    """Aggregate records into bitmap words: ``bits`` marks the records present and ``has_copies`` flags duplicates."""
    bits = F.bit_or("bit")
    return rows.groupBy(*BITMAP_WORD_KEY).agg(
        bits.alias("bits"), (F.count("*") > F.bit_count(bits)).alias("has_copies")
    )


def with_seen_bits(words: DataFrame, previous_words: DataFrame) -> DataFrame:
    """Add ``seen``, each word's bits already set in ``previous_words``. Non-matching previous words are not shuffled."""
    matched_words = previous_words.join(
        prepare_lookup(words.select(*BITMAP_WORD_KEY)), BITMAP_WORD_KEY, "left_semi"
    )
    return words.join(
        matched_words.groupBy(*BITMAP_WORD_KEY).agg(F.bit_or("bits").alias("seen")),
        BITMAP_WORD_KEY,
        "left",
    ).fillna({"seen": 0})


def get_unseen_bits(words: DataFrame) -> DataFrame:
    """Return the ``bits`` that are not set in ``seen``, given the output of :func:`with_seen_bits`."""
    unseen_bits = F.col("bits").bitwiseAND(F.bitwise_not("seen"))
    return words.filter(unseen_bits != 0).select(
        *BITMAP_WORD_KEY, unseen_bits.alias("bits")
    )


def sum_unseen_amounts(
    rows: DataFrame, words: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute partial sums of ``amount`` per ``by`` over the distinct records whose bit is not set in ``seen``."""
    needs_dedup = F.col("has_copies") | (F.col("seen").bitwiseAND(F.col("bits")) != 0)
    words_to_dedup = prepare_lookup(
        words.filter(needs_dedup).select(*BITMAP_WORD_KEY, "seen")
    )
    unseen_rows = rows.join(words_to_dedup, BITMAP_WORD_KEY, "left").filter(
        or_zero("seen").bitwiseAND(F.col("bit")) == 0
    )
    # Group potential duplicates by record so that each counts once. All other records are summed directly.
    dedup_key = [
        F.when(F.col("seen").isNotNull(), F.col(name)).alias(name)
        for name in (*BITMAP_WORD_KEY, "bit")
    ]
    return (
        unseen_rows.groupBy(*by, *dedup_key)
        .agg(F.sum("amount").alias("added"), F.max("amount").alias("once"))
        .select(
            *by,
            F.when(F.col("bit").isNull(), F.col("added"))
            .otherwise(F.col("once"))
            .alias("amount")
        )
    )


def deduplicate_records(rows: DataFrame) -> DataFrame:
    """Deduplicate records, counting dropped rows in ``replays``. Only rows in words with duplicates are shuffled."""
    indexed_rows = with_bitmap_position(rows)
    words_to_dedup = prepare_lookup(
        build_bitmap_words(indexed_rows).filter("has_copies").select(*BITMAP_WORD_KEY)
    )
    unique_rows = indexed_rows.join(
        words_to_dedup, BITMAP_WORD_KEY, "left_anti"
    ).select(*rows.columns, F.lit(0).cast("long").alias("replays"))
    # Duplicates are identical in every column, so grouping by all columns removes them.
    deduplicated_rows = (
        indexed_rows.join(words_to_dedup, BITMAP_WORD_KEY, "left_semi")
        .groupBy(*rows.columns)
        .agg((F.count("*") - 1).alias("replays"))
    )
    return unique_rows.unionByName(deduplicated_rows)
