"""Predict the probability that a statement arrives late from its office, weekday and month-end flag.

The model sums log-odds, as in naive Bayes. Each feature's late rate is smoothed toward the overall
rate, so an office with little history is scored mostly by the other features. Fitting uses only
integer counts, so it takes a single aggregation and is deterministic.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.functions.money import or_zero, ratio
from levybook.runtime import broadcast_if_small, stage

# Smoothing strength: the overall rate is weighted as this many statements in each feature's rate.
_PRIOR_STATEMENTS = 15
_MONTH_END_FROM_DAY = 27
_FACTORS = ("office", "weekday", "month_end")


def _log_odds(rate: Column) -> Column:
    """Return the log-odds of ``rate``, or null if it is 0 or 1."""
    return F.log(rate) - F.log(1 - rate)


def score_late_risk(delays: DataFrame, start: date) -> DataFrame:
    """Train on statements dated before ``start`` and score those dated on or after it."""
    features = stage(
        delays.withColumns(
            {
                "weekday": F.weekday("bank_date"),
                "month_end": F.dayofmonth("bank_date") >= _MONTH_END_FROM_DAY,
            }
        )
    )
    is_train = F.col("bank_date") < F.lit(start)
    counts = stage(
        features.filter(is_train)
        .groupBy(*_FACTORS)
        .agg(F.count("*").alias("all"), F.count_if("late").alias("late"))
    )
    overall_rate = counts.agg(or_zero(ratio(F.sum("late"), F.sum("all")))).scalar()
    base_rate = F.col("base_rate")

    scored = features.filter(~is_train).withColumn("base_rate", overall_rate)
    log_odds = _log_odds(base_rate)
    for feature in _FACTORS:
        stats = F.col(f"{feature}_seen")
        feature_counts = counts.groupBy(feature).agg(
            F.struct(F.sum("all").alias("all"), F.sum("late").alias("late")).alias(
                f"{feature}_seen"
            )
        )
        scored = scored.join(broadcast_if_small(feature_counts), feature, "left")
        rate = (or_zero(stats["late"]) + _PRIOR_STATEMENTS * base_rate) / (
            or_zero(stats["all"]) + _PRIOR_STATEMENTS
        )
        log_odds += _log_odds(rate) - _log_odds(base_rate)
    risk = F.coalesce(1 / (1 + F.exp(-log_odds)), base_rate)
    return scored.select(
        "statement_id", "office", "bank_date", "late", "base_rate", risk.alias("risk")
    )
