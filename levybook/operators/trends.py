"""Outlier detection, trend fitting and projections per line and district, based on daily line totals."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.functions.dates import month_start
from levybook.functions.money import to_major_units, total
from levybook.operators.periods import SERIES_KEY


def _lower_median(values: Column) -> Column:
    return F.get(F.sort_array(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def detect_outliers(
    totals: DataFrame, min_days: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Return the days more than ``mad_threshold`` median absolute deviations (MAD) from their series' median."""
    series_stats = (
        totals.groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("bank_date", "value")).alias("days"))
        .filter(F.size("days") >= min_days)
        .withColumn("usual", _lower_median(F.col("days")["value"]))
        .withColumn(
            "spread",
            _lower_median(
                F.transform("days", lambda day: F.abs(day["value"] - F.col("usual")))
            ),
        )
    )
    mad = F.col("spread")
    outlier_days = F.filter(
        "days",
        lambda day: (mad > 0)
        & (F.abs(day["value"] - F.col("usual")) > mad_threshold * mad),
    )
    outliers = series_stats.select(
        *SERIES_KEY, "usual", "spread", F.inline(outlier_days)
    )
    return outliers.select("bank_date", *SERIES_KEY, "value", "usual", "spread")


def fit_linear_trend(totals: DataFrame, origin: date, min_days: int = 3) -> DataFrame:
    """Fit a least-squares line to each series, regressing the value in major units on days since ``origin``."""
    x = F.datediff("bank_date", F.lit(origin))
    y = to_major_units(F.col("value"))
    has_variance = F.min("value") != F.max("value")
    return (
        totals.groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("days"),
            F.when(has_variance, F.regr_slope(y, x)).otherwise(0.0).alias("slope"),
            F.when(has_variance, F.regr_intercept(y, x))
            .otherwise(F.min(y))
            .alias("intercept"),
            F.when(has_variance, F.regr_r2(y, x)).alias("r2"),
        )
        .filter(F.col("days") >= min_days)
    )


def project_month_end(
    totals: DataFrame, month: date, known_days: int = 15
) -> DataFrame:
    """Project the total for ``month`` from its first ``known_days``, using a factor fitted to earlier months."""
    monthly_totals = (
        totals.withColumn("month", month_start())
        .filter(F.col("month") <= F.lit(month))
        .groupBy(*SERIES_KEY, "month")
        .agg(
            to_major_units(
                total("value", F.dayofmonth("bank_date") <= known_days)
            ).alias("x"),
            to_major_units(F.sum("value")).alias("y"),
        )
    )
    x = F.col("x")
    y = F.col("y")
    is_earlier = F.col("month") < F.lit(month.replace(day=1))
    factor = F.try_divide(total(x * y, is_earlier), total(x * x, is_earlier))
    month_to_date = total(x, ~is_earlier)
    return (
        monthly_totals.groupBy(*SERIES_KEY)
        .agg(
            F.count_if(is_earlier & (x != 0)).cast("int").alias("months"),
            factor.alias("factor"),
            month_to_date.alias("first_half"),
            (factor * month_to_date).alias("projected"),
            total(y, ~is_earlier).alias("actual"),
        )
        .filter(F.col("months") > 0)
    )
