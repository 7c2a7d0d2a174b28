"""Selection of individual ledger records for audit. Duplicate records count once.

Each operator first uses aggregates to narrow down the candidates, so only a few records are sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levybook.functions.dates import month_start
from levybook.operators.ledger import RECORD_KEY
from levybook.operators.prefix_sum import with_running_sum
from levybook.operators.replays import deduplicate_records
from levybook.runtime import prepare_lookup, stage

# Each log-scale size bucket covers amounts within about 3% of each other.
_SIZE_BUCKETS_PER_LOG = 32
# A statement is sampled in blocks of up to 2 ** 12 records.
_BLOCK_BITS = 12


def find_largest_records(rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest receipts and refunds per month and district.

    A group's ``top_n`` highest size buckets hold at least ``top_n`` distinct records, so smaller amounts
    can be pruned. Computing that threshold takes a small aggregation and avoids sorting the ledger.
    """
    group_cols = ["month", "district", "direction"]
    nonzero_rows = rows.filter(F.col("amount") != 0).withColumns(
        {
            "month": month_start(),
            "direction": F.when(F.col("amount") > 0, "receipt").otherwise("refund"),
            "size": F.abs("amount"),
        }
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("size"))
    thresholds = prepare_lookup(
        nonzero_rows.groupBy(
            *group_cols, F.floor(F.log("size") * _SIZE_BUCKETS_PER_LOG)
        )
        .agg(F.min("size").alias("size"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .groupBy(*group_cols)
        .agg(F.min("size").alias("floor"))
    )
    record_cols = [*RECORD_KEY, "bank_date", "office", "code", "amount"]
    return (
        nonzero_rows.join(thresholds, group_cols)
        .filter(F.col("size") >= F.col("floor"))
        .select(*group_cols, "size", *record_cols)
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(rank_window.orderBy(F.desc("size"), *RECORD_KEY)),
        )
        .filter(F.col("place") <= top_n)
        .select(*group_cols, "place", *record_cols)
    )


def match_refunds(rows: DataFrame, within_days: int = 30) -> DataFrame:
    """Match each refund to the latest receipt of the opposite amount on the same account, if any.

    Only the first receipt of each day is eligible, so each account and amount has at most one
    candidate per calendar day, regardless of its row count.
    """
    join_key = ["office", "budget", "code", "size"]
    hashed_rows = rows.withColumn("size", F.abs("amount")).withColumn(
        "fingerprint", F.xxhash64(*join_key)
    )
    refunds = stage(
        hashed_rows.filter(F.col("amount") < 0)
        .select(*RECORD_KEY, "bank_date", "amount", *join_key, "fingerprint")
        .distinct()
    )
    # Most receipts are never refunded, so prefilter them by key hash. The final join uses the exact key.
    fingerprints = prepare_lookup(refunds.select("fingerprint").distinct())
    receipts = hashed_rows.filter(F.col("amount") > 0).join(
        fingerprints, "fingerprint", "left_semi"
    )
    candidates = prepare_lookup(
        receipts.groupBy(*join_key, "bank_date")
        .agg(F.min(F.struct(*RECORD_KEY)).alias("first"))
        .groupBy(*join_key)
        .agg(
            F.collect_list(
                F.struct("bank_date", "first.statement_id", "first.record_no")
            ).alias("candidates")
        )
    )
    recent_candidates = F.filter(
        "candidates",
        lambda candidate: F.datediff("bank_date", candidate["bank_date"]).between(
            0, within_days
        ),
    )
    return (
        refunds.join(candidates, join_key, "left")
        .withColumn("receipt", F.array_max(recent_candidates))
        .select(
            *RECORD_KEY,
            "bank_date",
            "office",
            "amount",
            F.col("receipt.statement_id").alias("receipt_statement_id"),
            F.col("receipt.record_no").alias("receipt_record_no"),
            F.datediff("bank_date", "receipt.bank_date").alias("days_between"),
        )
    )


def sample_monetary_units(rows: DataFrame, sample_size: int = 200) -> DataFrame:
    """Draw a systematic sample per district: the receipts where the running sum crosses a multiple of ``step``.

    The running sum is computed over blocks of records. A district has fewer than ``2 * sample_size``
    hits, so at most that many blocks are expanded to locate the individual records.
    """
    block_key = ["district", "bank_date", "statement_id", "block_no"]
    block_no = F.shiftright("record_no", _BLOCK_BITS).alias("block_no")
    receipts = rows.filter(F.col("amount") > 0).select(
        *block_key[:2], *RECORD_KEY, "amount", "received_at", block_no
    )
    block_totals = stage(
        deduplicate_records(receipts)
        .groupBy(*block_key)
        .agg(F.sum("amount").alias("amount"))
    )
    hits = F.expr("running div step - (running - amount) div step")
    sampled_blocks = prepare_lookup(
        with_running_sum(block_totals, block_key[:1], block_key[1:], "amount")
        .withColumn(
            "step", F.greatest(F.expr(f"group_total div {sample_size:d}"), F.lit(1))
        )
        .filter(hits > 0)
        .select(
            *block_key, "step", (F.col("running") - F.col("amount")).alias("before")
        )
    )
    block_running_sum = F.sum("amount").over(
        Window.partitionBy(*block_key).orderBy("record_no")
    )
    return (
        receipts.join(sampled_blocks, block_key)
        .distinct()
        .withColumn("running", F.col("before") + block_running_sum)
        .withColumn("hits", hits)
        .filter(F.col("hits") > 0)
        .select(
            *RECORD_KEY,
            "district",
            "bank_date",
            "amount",
            F.col("running").alias("running_amount"),
            "step",
            "hits",
        )
    )
