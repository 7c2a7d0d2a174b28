"""Queries that run each corpus operator on a full table, given a Spark session and the input data folder."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.llm import jaccard, mixing, pivot_search, quality
from levybook.llm.corpus import read
from levybook.llm.decontamination import find_contamination
from levybook.llm.main_text import with_main_text
from levybook.llm.packing import pack_sequences
from levybook.llm.personal_formats import PII_FORMATS
from levybook.llm.pseudonyms import pseudonymize
from levybook.llm.repeats import remove_repeats
from levybook.llm.secret_rules import BASE_RULES
from levybook.llm.secret_scan import with_secrets
from levybook.llm.tokenizer import read_ranks

# Spark redacts the values of settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.levybook.pseudonym.secret"
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)

LARGEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, greatest(len(words) - 1, 2))])
        AS shingle
    FROM words WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON reachable.other_id = links.doc_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other_id) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, with vectors quantized to 1/256."""
    vectors = read(spark, folder, "embeddings").select(
        "vec_id", pivot_search.quantize(F.col("embedding"))
    )
    queries = vectors.filter(F.col("vec_id") % 50 == 0).toDF("query_id", "vector")
    return pivot_search.top_k(
        pivot_search.build_index(vectors.toDF("vec_id", "vector")), queries, k=5
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return per-document counts and a hash of the remaining text."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return remove_repeats(read(spark, folder, "documents"), length=200).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize PII, including mistyped card numbers, and return each text with its replacement positions."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms.",
            stacklevel=2,
        )
    result = pseudonymize(
        read(spark, folder, "documents"),
        (key or "public trial key").encode(),
        kinds=PII_FORMATS,
    )
    return result.select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("bigint").alias("n_replaced"),
        "pseudonyms",
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = with_main_text(read(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into 2,048-token sequences with segment boundaries and positions."""
    return pack_sequences(read(spark, folder, "documents"), read_ranks())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words taken from each document for a data mix whose source weights cycle through 5, 2 and 1."""
    mix = mixing.plan_mix(read(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixing.compute_document_usage(mix).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def train_quality_model(
    spark: SparkSession, documents: DataFrame, folder: str
) -> quality.QualityModel:
    """Train a quality classifier on the labels in ``folder``, excluding the 25% holdout set."""
    labels = (
        read(spark, folder, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )
    return quality.train(documents, labels)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    documents = read(spark, folder, "documents")
    scored = quality.with_score(
        documents, train_quality_model(spark, documents, folder)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents that contain at least 80% of a benchmark item, along with the matched item."""
    return find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the three base kinds, plus all spans."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)),
            ",",
        )

    return with_secrets(read(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard.find_similar_groups(
        read(spark, folder, "documents"), width=3, threshold=0.9
    )
