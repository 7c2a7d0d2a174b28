"""Tests for results with no SQL equivalent: sketch error bounds, solution validity and holdout accuracy."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from levybook.models import forecast, lateness, peers, suggestions
from levybook.operators import balancing, clipping, rules, sketches
from levybook.plans import estimates, reports
from levybook.plans.dataset import Dataset
from tests.builders import ledger_row, collect_sorted_rows, write_tables
from tests.expected import select


@pytest.fixture(scope="module")
def long_history(data_root):
    return str(data_root / "sf0.1")


def test_approx_quantiles_are_within_rank_error_bound(spark, long_history):
    query = """SELECT year(bank_date), budget, chapter, list_sort(list(amount))
        FROM usable WHERE code NOTNULL GROUP BY ALL"""
    groups = {tuple(key): amounts for *key, amounts in select(long_history, query)}
    rows = collect_sorted_rows(estimates.approx_amount_quantiles(spark, long_history))
    assert [row[:4] for row in rows] == sorted(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for row in rows:
        amounts, tolerance = groups[row[:3]], row[3] / 1000 + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_account_counts_are_within_five_percent(spark, data_dir):
    query = """SELECT DISTINCT district, month, count(*) OVER this_month AS records,
            count(DISTINCT account) OVER this_month AS monthly, count(DISTINCT account) OVER so_far AS yearly
        FROM (SELECT *, (office, budget, section, code) AS account FROM usable WHERE amount <> 0)
        WINDOW this_month AS (PARTITION BY district, month),
            so_far AS (PARTITION BY district, year(month) ORDER BY month)"""
    expected_rows = sorted(select(data_dir, query))
    rows = collect_sorted_rows(estimates.approx_active_accounts(spark, data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in expected_rows]
    assert [row[3:] for row in rows] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in expected_rows
    ]


def test_account_counts_ignore_duplicates_and_row_order(spark):
    ledger_df = spark.range(40_000, numPartitions=1).selectExpr(
        "make_date(2024, 1 + int(id % 2), 1) AS bank_date",
        "83 AS district",
        "'101' AS office",
        "0 AS budget",
        "'1' AS section",
        "string(id) AS code",
        "1 AS amount",
    )
    baseline_df = sketches.estimate_active_accounts(ledger_df)
    doubled_df = sketches.estimate_active_accounts(
        ledger_df.union(ledger_df).repartition(50)
    )
    assert collect_sorted_rows(doubled_df) == collect_sorted_rows(
        baseline_df.withColumn("records", 2 * F.col("records"))
    )


def assert_balanced(rows):
    errors = defaultdict(int)
    for month, line, district, value, units in rows:
        for grouping_key in [
            (line, district),
            (line, None),
            (None, district),
            (None, None),
        ]:
            errors[month, grouping_key] += 100 * units - value
    assert max(map(abs, errors.values())) < 100


def test_balanced_rounding_preserves_row_column_and_grand_totals(spark, data_dir):
    rows = collect_sorted_rows(reports.balanced_rounding(spark, data_dir))
    expected_rows = select(
        data_dir,
        "SELECT monthly.* FROM monthly JOIN lines USING (line_code) WHERE block = 'main'",
    )
    assert [row[:4] for row in rows] == sorted(expected_rows)
    assert_balanced(rows)
    assert collect_sorted_rows(reports.balanced_rounding(spark, data_dir)) == rows


def test_balanced_rounding_handles_sparse_tables_with_ties_and_near_integers(spark):
    rng = np.random.default_rng(5)
    values = [
        "50",
        "-50",
        "150",
        "0",
        "100",
        "0.000001",
        "-0.000001",
        "99.999999",
        "33.333333",
        "1e20",
    ]
    indices = np.argwhere(rng.random((60, 5, 4)) < 0.6).tolist()
    cells = [(*index, Decimal(rng.choice(values))) for index in indices]
    totals_df = spark.createDataFrame(
        cells, "month int, line_code string, district int, value decimal(38,6)"
    )
    assert_balanced(collect_sorted_rows(balancing.with_balanced_units(totals_df)))


def test_clipping_is_exact_when_bounds_fall_inside_bins(spark):
    rng = np.random.default_rng(3)
    groups = {
        "wide": np.exp(14 + rng.standard_t(4, 200_000).clip(-13, 20)).astype(np.int64),
        "narrow": (10**9 + 1000 * rng.standard_t(3, 5_000)).astype(np.int64),
        "equal": np.full(50_000, 777),
    }
    amounts_pdf = pd.concat(
        pd.DataFrame({"office": name, "amount": amounts})
        for name, amounts in groups.items()
    )
    ledger_df = spark.createDataFrame(
        pa.table(amounts_pdf.assign(budget=0, chapter="1101", code="11010100"))
    )
    for office, _, _, *result in collect_sorted_rows(
        clipping.compute_clipped_baselines(ledger_df)
    ):
        inliers, iterations = groups[office], 0
        while (
            is_outlier := np.abs(np.log(inliers) - np.log(inliers).mean())
            > 3 * np.log(inliers).std() + 1e-9
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        assert result[:5] == [
            len(inliers),
            len(groups[office]) - len(inliers),
            iterations,
            inliers.min(),
            inliers.max(),
        ]
        assert result[5] == pytest.approx(math.exp(np.log(inliers).mean()))


def test_each_office_is_assigned_to_nearest_centroid(spark, data_dir):
    counts = select(
        data_dir,
        "SELECT office, budget, chapter, count(*) FROM usable WHERE code NOTNULL GROUP BY ALL",
    )
    counts_pdf = pd.DataFrame(counts).pivot(index=0, columns=[1, 2], values=3).fillna(0)
    vectors = counts_pdf.div(counts_pdf.sum(axis=1), axis=0)
    clusters_pdf = (
        estimates.office_mix_clusters(spark, data_dir)
        .toPandas()
        .set_index("office")
        .sort_index()
    )
    centroids = vectors.groupby(clusters_pdf["cluster"]).mean()
    distances = pd.DataFrame(
        {
            name: ((vectors - centroid) ** 2).sum(axis=1) ** 0.5
            for name, centroid in centroids.iterrows()
        }
    )

    assert list(clusters_pdf["records"]) == list(counts_pdf.sum(axis=1))
    assert [
        members.index.min() for _, members in clusters_pdf.groupby("cluster")
    ] == list(centroids.index)
    assert len(centroids) == 4
    assert list(distances.idxmin(axis=1)) == list(clusters_pdf["cluster"])
    assert list(distances.min(axis=1)) == pytest.approx(list(clusters_pdf["distance"]))


def test_identical_feature_vectors_produce_fewer_clusters(spark):
    rows = [("b", "1"), ("a", "1"), ("a", "1"), ("c", "1"), ("c", "2")]
    ledger_df = spark.createDataFrame(rows, "office string, code string").selectExpr(
        "*", "0 AS budget", "code AS chapter"
    )
    assert collect_sorted_rows(peers.find_peer_groups(ledger_df)) == [
        ("a", 2, "a", 0),
        ("b", 1, "a", 0),
        ("c", 2, "c", 0),
    ]


def test_dimensionality_reduction_preserves_clusters_with_many_rare_chapters(spark):
    ledger_df = spark.range(6000).selectExpr(
        "string(id % 6) AS office",
        "0 AS budget",
        "string(if(id % 5 > 0, id % 2, id)) AS chapter",
        "'x' AS code",
    )
    full_rows, reduced_rows = (
        collect_sorted_rows(
            peers.find_peer_groups(ledger_df, clusters=2, axes_per_task=axes)
        )
        for axes in (9999, 50)
    )
    assert [row[:3] for row in reduced_rows] == [
        (str(office), 1000, str(office % 2)) for office in range(6)
    ]
    assert [row[3] for row in reduced_rows] == pytest.approx(
        [row[3] for row in full_rows]
    )


def test_forecasts_cover_every_main_line_and_holdout_day(spark, data_dir):
    query = """SELECT *, coalesce(median(actual) FILTER (bank_date < '2024-09-01') OVER (PARTITION BY line_code), 0)
        FROM (
            SELECT line_code, bank_date, coalesce(sum(value), 0)::DOUBLE / 100 AS actual
            FROM history_line_cells JOIN lines USING (line_code) LEFT JOIN daily USING (bank_date, line_code)
            WHERE block = 'main' AND isodow(bank_date) <= 5 GROUP BY ALL
        ) QUALIFY bank_date >= '2024-09-01'"""
    expected_rows = sorted(select(data_dir, query))
    rows = collect_sorted_rows(estimates.line_revenue_forecast(spark, data_dir))
    assert [row[:2] for row in rows] == [row[:2] for row in expected_rows]
    assert [row[2:4] for row in rows] == [
        pytest.approx(row[2:]) for row in expected_rows
    ]
    assert all(math.isfinite(row[4]) for row in rows)


def test_forecasts_beat_median_baseline_on_holdout_month(spark, long_history):
    forecast_df = estimates.line_revenue_forecast(spark, long_history)
    model_error, baseline_error = forecast_df.selectExpr(
        "sum(abs(actual - forecast))", "sum(abs(actual - baseline))"
    ).first()
    assert model_error < baseline_error


def test_forecasts_learn_seasonality_and_ignore_future_data_and_outliers(spark):
    holdout_start = date(2024, 9, 1)
    true_values = {
        holdout_start + timedelta(n): 1000 * 1.001**n * (3 if n % 7 == 1 else 1)
        for n in range(-600, 30)
    }
    observed = {
        day: actual if day < holdout_start else -5.0
        for day, actual in true_values.items()
    } | {date(2024, 8, 30): 1e12}
    actuals_df = spark.createDataFrame(
        [("L", *item) for item in observed.items()],
        ["line_code", "bank_date", "actual"],
    )
    predicted = dict(
        collect_sorted_rows(
            forecast.forecast_lines(actuals_df, holdout_start), "bank_date", "forecast"
        )
    )
    assert predicted == pytest.approx(
        {day: actual for day, actual in true_values.items() if day >= holdout_start},
        rel=0.05,
    )


def test_late_risk_beats_base_rate_on_holdout_statements(spark, long_history):
    query = """SELECT statement_id, office, bank_date, delay >= 2 AS late,
            avg((delay >= 2)::INT) FILTER (bank_date < '2024-07-01') OVER ()
        FROM deliveries QUALIFY bank_date >= '2024-07-01'"""
    expected_rows = sorted(select(long_history, query))
    rows = collect_sorted_rows(estimates.late_statement_risk(spark, long_history))
    assert [row[:4] for row in rows] == [row[:4] for row in expected_rows]
    late, base_rate, risk = np.array([row[3:] for row in rows], float).T
    assert base_rate == pytest.approx(expected_rows[0][4])
    assert 0 <= risk.min() <= risk.max() <= 1
    assert np.mean((risk - late) ** 2) < 0.95 * np.mean((base_rate - late) ** 2)


@pytest.mark.parametrize(("history", "risk"), [([], 0), ([False], 0), ([True], 1)])
def test_late_risk_with_empty_or_single_class_history(spark, history, risk):
    holdout_start = date(2024, 7, 1)
    rows = [(1, "101", holdout_start, True)] + [
        (2, "101", date(2024, 1, 1), late) for late in history
    ]
    delays_df = spark.createDataFrame(
        rows, "statement_id long, office string, bank_date date, late boolean"
    )
    assert collect_sorted_rows(
        lateness.score_late_risk(delays_df, holdout_start), "base_rate", "risk"
    ) == [(risk, risk)]


def test_suggestions_predict_lines_for_holdout_codes(spark, generated_dir):
    dataset = Dataset(spark, generated_dir)
    shares_df = suggestions.compute_line_shares(
        rules.accounts(dataset.usable_rows()), dataset.config.main_rules
    )
    is_holdout = F.crc32("code") % 4 == 0
    ground_truth = set(
        collect_sorted_rows(shares_df.where(is_holdout), "budget", "code", "line_code")
    )
    holdout_df = shares_df.where(is_holdout).select("budget", "code").distinct()
    predictions = collect_sorted_rows(
        suggestions.suggest_lines(holdout_df, shares_df.where(~is_holdout)),
        "budget",
        "code",
        "line_code",
    )
    assert len(predictions) > 40
    assert (
        sum(prediction in ground_truth for prediction in predictions) / len(predictions)
        > 0.7
    )


def test_suggestions_use_closest_match_in_code_hierarchy(spark, tmp_path):
    matched_accounts = [(0, "11010100"), (0, "11020401")]
    expected_suggestions = {
        (0, "11О10100"): ("L01", "code", 1, 1),
        (0, "11020499"): ("L02", "paragraph", 1, 1),
        (0, "11029900"): ("L02", "chapter", 1, 1),
        (2, "11020401"): ("L02", "code_in_any_budget", 1, 1),
        (0, "99999999"): ("L01", "budget", 2, 0.5),
        (2, ""): ("L01", "any", 2, 0.5),
    }
    accounts = [*matched_accounts, *expected_suggestions, (0, None)]
    rows = [
        ledger_row(1, n, 5, budget=budget, code=code)
        for n, (budget, code) in enumerate(accounts)
    ]
    suggestions_df = estimates.unmatched_code_suggestions(
        spark, write_tables(tmp_path, ledger_records=rows)
    )
    actual_rows = collect_sorted_rows(
        suggestions_df, "budget", "code", "line_code", "basis", "relatives", "agreement"
    )
    assert {row[:2]: row[2:] for row in actual_rows} == expected_suggestions
