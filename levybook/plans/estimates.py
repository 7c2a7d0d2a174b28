"""Approximate profiles, trends and predictions from the ledger history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from levybook.models import forecast, lateness, peers, suggestions
from levybook.operators import delivery, sketches, trends
from levybook.operators.layout import MAIN, filter_block
from levybook.plans.dataset import Dataset


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per year and chapter, for setting thresholds.

    Each quantile is an observed amount, with a rank error below 0.1% of ``records``.
    """
    return sketches.estimate_amount_quantiles(Dataset(spark, data_dir).usable_rows())


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active accounts per district, monthly and year to date.

    Here an account is keyed by office, budget, section and code. Estimates are typically within 1%.
    """
    return sketches.estimate_active_accounts(Dataset(spark, data_dir).usable_rows())


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (office, code) pairs that account for at least 0.1% of ledger records.

    An approximation would suffice, but exact counts cost no more, so ``estimated_records`` is exact.
    """
    return sketches.find_frequent_codes(Dataset(spark, data_dir).usable_rows())


def line_trend_fit(
    spark: SparkSession, data_dir: str, *, origin: date = date(2023, 1, 1)
) -> DataFrame:
    """Fit a linear trend to daily receipts per line and district.

    ``slope`` is in major units per day, and ``intercept`` is the value at ``origin``. Days without a rule match
    are excluded from the fit.
    """
    return trends.fit_linear_trend(Dataset(spark, data_dir).line_totals(), origin)


def month_end_projection(
    spark: SparkSession, data_dir: str, *, month: date = date(2024, 9, 1)
) -> DataFrame:
    """Project month-end receipts from the first half of the month, based on prior months.

    Returns one row per line and district, in major units, with the ``actual`` total for comparison.
    """
    return trends.project_month_end(Dataset(spark, data_dir).line_totals(), month)


def missing_day_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute receipts for missing statements from the office's size and the day's activity.

    Returns one row per office and weekday with no receipts, provided the office has receipts on other days and
    the day has receipts from other offices.
    """
    return delivery.impute_missing_days(Dataset(spark, data_dir).usable_rows())


def line_revenue_forecast(
    spark: SparkSession, data_dir: str, *, start: date = date(2024, 9, 1)
) -> DataFrame:
    """Forecast each main line's daily receipts from ``start`` onward, using its history and calendar features.

    Data from ``start`` onward is held out of training, so ``actual`` can be used to evaluate the forecast
    against a median baseline.
    """
    data = Dataset(spark, data_dir)
    actuals_df = forecast.compute_daily_actuals(
        data.usable_rows(), data.config.rules, filter_block(data.config.layout, MAIN)
    )
    return forecast.forecast_lines(actuals_df, start)


def late_statement_risk(
    spark: SparkSession, data_dir: str, *, start: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the probability that each statement from ``start`` onward is late, to flag reports likely to change.

    The model is trained only on earlier statements, so ``late`` can be used to evaluate ``risk`` against
    ``base_rate``.
    """
    data = Dataset(spark, data_dir)
    return lateness.score_late_risk(
        delivery.compute_statement_delays(data.ledger(), data.config.offices), start
    )


def office_mix_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster offices into peer groups by the mix of taxes they report.

    A large ``distance`` indicates that the office is an outlier within its cluster.
    """
    return peers.find_peer_groups(Dataset(spark, data_dir).usable_rows(), clusters)


def unmatched_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a main line for each code that matches no rule, based on similar codes that do match.

    ``basis`` indicates how closely related those codes are, and ``agreement`` is the suggested line's vote share.
    """
    data = Dataset(spark, data_dir)
    return suggestions.suggest_lines_for_unmatched(
        data.usable_rows(), data.config.rules, data.config.layout
    )
