"""Forecast daily receipts for each report line from trend and calendar features.

Taxes fall due on fixed days of the month or quarter, and a single data entry error can exceed a year's
receipts. The model is therefore a ridge regression on an arcsinh-transformed target that minimizes absolute
rather than squared error. Each line is fitted in its own task, on one row per day.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.functions.dates import is_weekday
from levybook.functions.money import to_major_units
from levybook.operators.report import compute_rows_per_group
from levybook.operators.rules import line_totals
from levybook.runtime import spread

_RIDGE_PENALTY = 4.0
_IRLS_ITERATIONS = 30
# Residuals below this floor get the same weight, which keeps IRLS numerically stable.
_MIN_RESIDUAL = 0.1
_RESULT_SCHEMA = (
    "line_code string, bank_date date, actual double, baseline double, forecast double"
)


def _calendar_features(days: pd.DatetimeIndex, start: date) -> np.ndarray:
    years = (days - pd.Timestamp(start)).days.to_numpy() / 365
    weekday = np.eye(7)[days.weekday]
    month_of_quarter = np.eye(3)[days.month % 3]
    # Payments cluster in the few days leading up to a due date, so adjacent days share a feature.
    day_window = (np.abs(days.day.to_numpy()[:, None] - np.arange(1, 32)) <= 1) / 2
    quarterly_day_window = (
        month_of_quarter[:, :, None] * day_window[:, None, :]
    ).reshape(len(days), -1) / 2
    return np.column_stack(
        [
            np.ones(len(days)),
            years,
            weekday,
            month_of_quarter,
            day_window,
            quarterly_day_window,
        ]
    )


def _fit_lad_regression(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit least absolute deviations by iteratively reweighted least squares (IRLS).

    The first feature is the intercept and is not regularized.
    """
    penalty = np.diag([0.0] + [_RIDGE_PENALTY] * (features.shape[1] - 1))
    weights = np.ones(len(target))
    for _ in range(_IRLS_ITERATIONS):
        weighted_features = features.T * weights
        coefficients = np.linalg.solve(
            weighted_features @ features + penalty, weighted_features @ target
        )
        weights = 1 / np.maximum(
            np.abs(target - features @ coefficients), _MIN_RESIDUAL
        )
    return coefficients


def _forecast_line(line_pdf: pd.DataFrame, start: date) -> pd.DataFrame:
    line_pdf = line_pdf.sort_values("bank_date")
    is_train = (line_pdf["bank_date"] < start).to_numpy()
    history = line_pdf["actual"].to_numpy()[is_train]
    if not history.any():
        return line_pdf[~is_train].assign(baseline=0.0, forecast=0.0)

    # arcsinh behaves like a log transform above this scale, but also handles zeros and negative values (refunds).
    scale = np.median(np.abs(history[history != 0])) / 2
    target = np.arcsinh(history / scale)
    features = _calendar_features(pd.DatetimeIndex(line_pdf["bank_date"]), start)
    predicted = np.clip(
        features[~is_train] @ _fit_lad_regression(features[is_train], target),
        target.min(),
        target.max(),
    )
    return line_pdf[~is_train].assign(
        baseline=np.median(history), forecast=scale * np.sinh(predicted)
    )


def compute_daily_actuals(
    ledger: DataFrame, rules: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each line's total across all districts, in major currency units, for every weekday with ledger rows."""
    group_cols = ("bank_date", "line_code")
    totals = line_totals(
        ledger.where(is_weekday()), rules, group_cols, keep_unmatched=True
    )
    grid = compute_rows_per_group(
        totals,
        lines.select("line_code", F.array("line_code").alias("line_codes")),
        group_cols[:1],
    )
    return grid.select(
        "line_code", "bank_date", to_major_units(F.col("value")).alias("actual")
    )


def forecast_lines(actuals: DataFrame, start: date) -> DataFrame:
    """Return the rows from ``start`` onward, with a ``forecast`` and a median ``baseline`` based on earlier days."""
    grouped = spread(actuals, "line_code").groupBy("line_code")
    return grouped.applyInPandas(
        lambda line_pdf: _forecast_line(line_pdf, start), _RESULT_SCHEMA
    )
