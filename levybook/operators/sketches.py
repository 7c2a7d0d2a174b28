"""Ledger profiling with mergeable sketches and counts, built map-side before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levybook.functions.dates import month_start
from levybook.runtime import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_amount_quantiles(rows: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate amount quantiles per year, budget and chapter, with a rank error of at most ``n / accuracy``."""
    group_cols = [F.year("bank_date").alias("year"), "budget", "chapter"]
    estimates = F.percentile_approx("amount", list(QUANTILES.values()), accuracy)
    return (
        rows.filter(F.col("code").isNotNull())
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("records"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    """Estimate the distinct count after a self-union, since an unmerged sketch's estimate depends on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_active_accounts(rows: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate the distinct accounts with non-zero amounts per district, both monthly and year to date.

    The year-to-date figure is the union of the monthly HyperLogLog sketches, so the rows are read once.
    """
    account_cols = [F.col(name) for name in ("office", "budget", "section", "code")]
    # xxhash64 skips nulls, so the null flags distinguish a null section from a null code.
    account_hash = F.xxhash64(
        *account_cols, F.col("section").isNull(), F.col("code").isNull()
    )
    ytd_window = Window.partitionBy("district", F.year("month")).orderBy("month")
    return (
        rows.filter(F.col("amount") != 0)
        .groupBy("district", month_start().alias("month"))
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(account_hash, precision_bits).alias("sketch"),
        )
        .select(
            "district",
            "month",
            "records",
            _estimate_cardinality(F.col("sketch")).alias("accounts"),
            _estimate_cardinality(F.hll_union_agg("sketch").over(ytd_window)).alias(
                "accounts_year_to_date"
            ),
        )
    )


def find_frequent_codes(rows: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return the (office, code) pairs that make up at least ``1 / one_in_n`` of the records with a code.

    There are far fewer pairs than rows, so counts combined map-side are as cheap as a sketch.
    They are also exact, and do not have to be merged in a single task.
    """
    rows_with_code = rows.filter(F.col("code").isNotNull())
    counts = checkpoint(
        rows_with_code.groupBy("office", "code").agg(
            F.count("*").alias("estimated_records")
        )
    )
    counts_with_total = counts.withColumn(
        "total_records", counts.agg(F.sum("estimated_records")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_records") * one_in_n >= F.col("total_records")
    )
