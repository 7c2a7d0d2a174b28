"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the directory containing the other tables.
All stages except the last preserve the input columns. See each stage's operator for how it handles nulls,
empty and very long texts, duplicate rows, extra columns and empty tables.

    spark-submit corpus_pipeline.py TABLES OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from levybook.llm import mixing, packing
from levybook.llm.corpus import read
from levybook.llm.decontamination import drop_contaminated
from levybook.llm.jaccard import drop_near_duplicates
from levybook.llm.quality import filter_by_quality
from levybook.llm.queries import QUALITY_THRESHOLD, SOURCE_WEIGHTS, train_quality_model
from levybook.llm.scratch import keep, scratch
from levybook.llm.tokenizer import read_ranks
from levybook.session import build_session

SEQUENCE_LENGTH = 2048


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, since each batch is copied several times in the executors' limited off-heap memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``."""
    _configure_arrow_batch_size(spark)
    return filter_by_quality(
        docs, train_quality_model(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source reaches its target share of the word count."""
    return mixing.build_mixed_documents(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    _configure_arrow_batch_size(spark)
    return packing.pack_sequences(docs, read_ranks(), SEQUENCE_LENGTH)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with scratch(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out", help="folder for one .npz file per shard")
    args = parser.parse_args()
    sequences = run(build_session(), args.tables)
    packing.write_matrices(
        sequences, args.out, packing.select_id_dtype(read_ranks(), SEQUENCE_LENGTH)
    )


if __name__ == "__main__":
    main()
