"""Detect benchmark contamination in documents by MinHash containment, using only built-in Spark functions.

The MinHash of a long document says little about a short benchmark item, because their Jaccard similarity is
tiny. Following Zhu, Nargesian, Pu and Miller, "LSH Ensemble" (2016), the search is therefore partitioned by
size: items are grouped into classes by shingle count, and each class sketches the documents in windows of at
most half the shingles required for a match. A document is a candidate for an item if one of its windows has a
MinHash among the item's hashes. Candidates are verified against the shingles of the whole document.

A verbatim item covers a whole window, so it is always found. However an item's shingles are scattered, the
false negative probability is at most about ``exp(-2 * num_hashes)``. There are no false positives.

Words are lowercased runs of letters and digits, so punctuation and formatting do not affect matching. A text
shorter than the shingle size forms a single shingle, so such an item matches only documents with exactly its
words. Null texts and texts without words match nothing. Ids may be null or duplicated, as each text is checked
independently. Texts are never truncated, other columns are ignored, and an empty table yields no matches.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.llm.corpus import KEY_COLUMNS, key_columns, key_join_condition
from levybook.llm.scratch import keep
from levybook.runtime import prepare_lookup

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    shingle_size: int = 5,
    containment: float = 0.8,
    num_hashes: int = 4,
) -> DataFrame:
    """Find documents containing at least a ``containment`` fraction of a benchmark item's distinct word shingles.

    Returns one row per ``doc_id`` and ``item_id`` pair, with the maximum ``containment`` found for it.
    """
    matches_df = _find_contaminated_pairs(
        documents, items, shingle_size, containment, num_hashes
    )
    item_ids_df = items.select(
        "item_id", _item_key(_tokenize(F.col("text"))).alias("item_key")
    ).distinct()
    joined_df = matches_df.join(prepare_lookup(item_ids_df), "item_key")
    return joined_df.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    shingle_size: int = 5,
    containment: float = 0.8,
    num_hashes: int = 4,
) -> DataFrame:
    """Drop the rows in whose text :func:`find_contamination` finds an item. Other rows are returned unchanged."""
    contaminated_df = keep(
        _find_contaminated_pairs(
            documents, items, shingle_size, containment, num_hashes
        )
        .select(*KEY_COLUMNS)
        .distinct()
    )
    return documents.join(
        contaminated_df, key_join_condition(documents, contaminated_df), "anti"
    )


def _find_contaminated_pairs(
    documents: DataFrame,
    items: DataFrame,
    shingle_size: int,
    containment: float,
    num_hashes: int,
) -> DataFrame:
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1.")
    benchmark_df = _prepare_benchmark_items(items, shingle_size, containment)
    texts_df = documents.select(*key_columns(documents), "doc_id", "text")
    candidates_df = keep(
        _find_candidate_pairs(texts_df, benchmark_df, shingle_size, num_hashes)
    )
    overlap_df = _count_shared_shingles(
        texts_df, benchmark_df, candidates_df, shingle_size
    )
    return overlap_df.filter("shared >= needed").selectExpr(
        *KEY_COLUMNS, "doc_id", "item_key", "shared / size AS containment"
    )


def _count_shared_shingles(
    texts_df: DataFrame,
    benchmark_df: DataFrame,
    candidates_df: DataFrame,
    shingle_size: int,
) -> DataFrame:
    """For each candidate pair, count how many of the item's ``size`` shingles are ``shared`` with the document.

    Each document is shingled once for all its candidates, since a single page may quote an entire benchmark.
    """
    exploded_shingles = F.posexplode("shingles").alias("shingle_no", "shingle")
    item_shingles_df = prepare_lookup(
        benchmark_df.select(
            "item_key", "needed", F.size("shingles").alias("size"), exploded_shingles
        )
    )
    return (
        texts_df.join(candidates_df, KEY_COLUMNS, "semi")
        .withColumn("words", _tokenize(F.col("text")))
        .select(
            *KEY_COLUMNS,
            "doc_id",
            F.explode_outer(_build_shingles(shingle_size, _join_words)).alias(
                "shingle"
            ),
        )
        .join(item_shingles_df, "shingle")
        .join(candidates_df, [*KEY_COLUMNS, "item_key"], "semi")
        .groupBy(*KEY_COLUMNS, "doc_id", "item_key", "needed", "size")
        .agg(F.count_distinct("shingle_no").alias("shared"))
    )


def _prepare_benchmark_items(
    items: DataFrame, shingle_size: int, containment: float
) -> DataFrame:
    """Deduplicate the items and add their ``shingles``, the count ``needed`` to match, and their size class's ``window``."""
    numerator, denominator = (
        Fraction(containment).limit_denominator(1_000_000).as_integer_ratio()
    )
    return keep(
        items.select(_tokenize(F.col("text")).alias("words"))
        .filter(F.size("words") > 0)
        .distinct()
        .withColumns(
            {
                "item_key": _item_key(F.col("words")),
                "shingles": F.array_distinct(
                    _build_shingles(shingle_size, _join_words)
                ),
            }
        )
        .withColumn(
            "needed",
            F.expr(
                f"(size(shingles) * {numerator}L + {denominator - 1}) div {denominator}"
            ),
        )
        .withColumn(
            "window", F.expr("shiftleft(1, greatest(length(bin(needed)) - 2, 0))")
        )
    )


def _find_candidate_pairs(
    texts_df: DataFrame, benchmark_df: DataFrame, shingle_size: int, num_hashes: int
) -> DataFrame:
    """Return the document and item pairs in which a window's MinHash matches one of the item's shingle hashes."""
    # Window sizes are powers of two, so at most 31 values are collected.
    window_sizes = [
        row.window for row in benchmark_df.select("window").distinct().collect()
    ]
    index_df = _hash_shingles(
        benchmark_df, ["item_key", "window"], shingle_size, num_hashes
    ).withColumn("value", F.explode_outer("values"))
    index_df = prepare_lookup(
        index_df.select(
            F.xxhash64("window", "value").alias("bucket"), "item_key"
        ).distinct()
    )

    sketches_df = (
        _hash_shingles(
            texts_df.select(*KEY_COLUMNS, _tokenize(F.col("text")).alias("words")),
            KEY_COLUMNS,
            shingle_size,
            num_hashes,
        )
        .withColumn("window", F.explode(F.lit(window_sizes).cast("array<int>")))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("values"), F.col("window")))
        )
        .select(
            *KEY_COLUMNS,
            "window",
            F.slice("values", F.col("start"), F.col("window")).alias("seen"),
        )
        .withColumn(
            "value", F.explode(F.array(F.array_min("seen"), F.array_max("seen")))
        )
        .select(*KEY_COLUMNS, F.xxhash64("window", "value").alias("bucket"))
    )
    return (
        sketches_df.join(index_df, "bucket").select(*KEY_COLUMNS, "item_key").distinct()
    )


def _hash_shingles(
    df: DataFrame, columns: list[str], shingle_size: int, num_hashes: int
) -> DataFrame:
    """Return one row per input row and hash function, with the shingle hashes in text order in ``values``.

    Each function counts as two of the ``num_hashes``, since its maximum is the MinHash under the reverse ordering.
    """

    def rehash(seed: int) -> Column:
        return F.transform("hashed", lambda shingle: F.xxhash64(F.lit(seed), shingle))

    hash_arrays = F.array("hashed", *map(rehash, range(1, (num_hashes + 1) // 2)))
    hashed_df = df.select(
        *columns, _build_shingles(shingle_size, F.xxhash64).alias("hashed")
    )
    return hashed_df.select(*columns, F.explode(hash_arrays).alias("values"))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _item_key(words: Column) -> Column:
    return F.unhex(F.md5(F.array_join(words, " ")))


def _join_words(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _build_shingles(shingle_size: int, combine: Callable[..., Column]) -> Column:
    """Shingle the ``words`` column, applying ``combine`` to each shingle's words. Words past the end are null."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_size, F.lit(0)))
    return F.transform(
        starts,
        lambda start: combine(
            *(F.get("words", start + offset) for offset in range(shingle_size))
        ),
    )
