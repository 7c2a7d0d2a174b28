"""Period aggregations of receipts: running totals, monthly comparisons, rankings and the classification rollup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levybook.functions.codes import is_digits
from levybook.functions.dates import month_start
from levybook.functions.money import ratio, total
from levybook.operators.rules import line_totals
from levybook.runtime import checkpoint, sorted_dates_array

# A series has at most one line total per day, so window partition size is bounded by the number of days.
SERIES_KEY = ("line_code", "district")
# Code prefix length for each classification level.
_LEVEL_DIGITS = {"chapter": 4, "paragraph": 6, "article": 8}


def compute_running_totals(totals: DataFrame) -> DataFrame:
    """Add month-to-date, year-to-date and trailing 30-day sums to daily line totals."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("bank_date"))
    value = F.col("value")
    running_sum = F.col("so_far")

    def sum_period_to_date(period: str) -> Column:
        period_window = Window.partitionBy(
            *SERIES_KEY, F.trunc("bank_date", period)
        ).orderBy("bank_date")
        return F.sum(value).over(period_window)

    # Subtract two running sums to get the trailing sum without re-aggregating 30 days for every row.
    lagged_sum = F.coalesce(
        F.sum(value).over(series_window.rangeBetween(Window.unboundedPreceding, -30)),
        F.lit(0),
    )
    return (
        totals.withColumn("so_far", F.sum(value).over(series_window))
        .withColumns(
            {
                "month_to_date": sum_period_to_date("month"),
                "year_to_date": sum_period_to_date("year"),
                "last_30_days": running_sum - lagged_sum,
            }
        )
        .drop("so_far")
    )


def compare_months(
    rows: DataFrame, rules: DataFrame, by: Sequence[str], months_back: int
) -> DataFrame:
    """Compare each line's monthly ``value``, grouped by ``by``, with its value ``months_back`` months earlier.

    Two months are compared only if both have ledger rows. A group missing from either month counts as 0 there.
    """
    keys = ("line_code", *by)
    totals = checkpoint(
        line_totals(
            rows.withColumn("month", month_start()),
            rules,
            ("month", *keys),
            keep_unmatched=True,
        )
    )
    months = sorted_dates_array(totals, "month")
    month = F.col("month")
    is_prior = F.col("is_prior")
    return (
        totals.filter(F.col("line_code").isNotNull())
        .withColumn("is_prior", F.explode(F.lit([False, True])))
        .withColumn(
            "month", F.when(is_prior, F.add_months(month, months_back)).otherwise(month)
        )
        .filter(
            F.array_contains(months, month)
            & F.array_contains(months, F.add_months(month, -months_back))
        )
        .groupBy("month", *keys)
        .agg(
            total("value", ~is_prior).alias("value"),
            total("value", is_prior).alias("prior_value"),
        )
        .withColumn("difference", F.col("value") - F.col("prior_value"))
    )


def compare_year_over_year(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Compare each line's monthly receipts per district with the same month a year earlier."""
    comparison = compare_months(rows, rules, ["district"], months_back=12)
    return comparison.withColumn(
        "growth", ratio(F.col("difference"), F.abs("prior_value"))
    )


def find_top_movers(rows: DataFrame, rules: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the (office, code) pairs with the largest absolute month-over-month change for each line."""
    rank_window = Window.partitionBy("month", "line_code").orderBy(
        F.abs("difference").desc(), "office", "code"
    )
    return (
        compare_months(rows, rules, ["office", "code"], months_back=1)
        .filter(F.col("difference") != 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "month",
            "line_code",
            "place",
            "office",
            "code",
            "value",
            "prior_value",
            "difference",
        )
    )


def rank_districts(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each district's rank and share of the total, per month and line."""
    partition_cols = ("month", "line_code")
    totals = line_totals(
        rows.withColumn("month", month_start()), rules, (*partition_cols, "district")
    )
    window = Window.partitionBy(*partition_cols)
    return totals.withColumns(
        {
            "place": F.rank().over(window.orderBy(F.desc("value"))),
            "share": ratio(F.col("value"), F.sum("value").over(window)),
        }
    )


def roll_up_by_classification(rows: DataFrame) -> DataFrame:
    """Aggregate monthly receipts and refunds at each classification level.

    Rows are pre-aggregated per code, so only those sums are exploded to the parent levels.
    """
    amount, code = F.col("amount"), F.col("code")
    measures = {
        "records": F.count("*"),
        "receipts": total(amount, amount > 0),
        "refunds": total(amount, amount < 0),
    }
    code_totals = rows.groupBy(month_start().alias("month"), "budget", "code").agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )

    def build_level(name: str, prefix: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), prefix.alias("prefix"))

    code_levels = F.array(
        *[
            build_level(name, F.substring(code, 1, digits))
            for name, digits in _LEVEL_DIGITS.items()
        ]
    )
    sublevels = F.when(is_digits(code, 8), code_levels).otherwise(
        F.array(build_level("unclassified", F.lit("")))
    )
    return (
        code_totals.select(
            "*", F.inline(F.array_prepend(sublevels, build_level("budget", F.lit(""))))
        )
        .groupBy("month", "budget", "level", "prefix")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .withColumn("net", F.col("receipts") + F.col("refunds"))
    )
