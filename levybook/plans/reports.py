"""Daily and monthly reports over the ledger history, for any set of districts."""

from pyspark.sql import DataFrame, SparkSession

from levybook.functions.dates import month_start
from levybook.operators import balancing, periods, report
from levybook.operators.layout import MAIN, build_detail_rows, filter_block
from levybook.operators.rules import line_totals
from levybook.plans.dataset import Dataset


def _compute_daily_totals(data: Dataset) -> DataFrame:
    return report.compute_report_totals(data.usable_rows(), data.config.rules)


def _build_report_crosstab(
    data: Dataset, rows: DataFrame, columns: report.ReportColumns
) -> DataFrame:
    totals_df = report.compute_report_totals(
        data.usable_rows(),
        data.config.rules,
        districts=report.get_report_districts(columns),
    )
    return report.build_crosstab(totals_df, rows, columns=columns)


def district_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the unrounded daily totals of layout lines by report district.

    Every date with a usable row gets every line of both blocks, with missing amounts filled with 0.
    """
    data = Dataset(spark, data_dir)
    crosstab_df = _build_report_crosstab(
        data, build_detail_rows(data.config.layout), data.config.columns
    )
    return crosstab_df.select(
        "bank_date", "line_code", "block", "line_position", "name", *data.config.columns
    )


def named_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every named subtotal per day and district, including those not shown in the report.

    Every date and district with a usable row gets every subtotal, in exact minor units.
    """
    data = Dataset(spark, data_dir)
    subtotals_df = report.compute_rows_per_group(
        _compute_daily_totals(data), data.config.subtotals, ["bank_date", "district"]
    )
    return subtotals_df.select("bank_date", "district", "subtotal_id", "name", "value")


def all_district_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily main report for every district in the office list, in long format instead of fixed columns.

    Returns one row per date, district and main report row, with the exact ``value`` and the rounded ``units``.
    """
    data = Dataset(spark, data_dir)
    districts_df = data.config.offices.select("district").distinct()
    report_df = report.build_long_table(
        _compute_daily_totals(data),
        filter_block(data.config.report_rows, MAIN),
        districts_df,
    )
    return report_df.select("bank_date", "district", "row_no", "name", "value", "units")


def district_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily line totals for each configured district group.

    Groups may overlap or be empty. ``units`` is rounded after summing across districts.
    """
    data = Dataset(spark, data_dir)
    groups_df = data.config.table("district_groups")
    totals_df = report.sum_by_district_group(_compute_daily_totals(data), groups_df)
    report_df = report.build_long_table(
        totals_df, build_detail_rows(data.config.layout), groups_df.select("group_name")
    )
    return report_df.select("bank_date", "group_name", "line_code", "value", "units")


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main and footer report per calendar month, rounded from exact monthly totals."""
    data = Dataset(spark, data_dir)
    config = data.config
    ledger_df = data.usable_rows().withColumn("month", month_start())
    return report.build_rounded_report(
        ledger_df, config.rules, config.styled_rows, config.columns, "month"
    )


def rounding_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find displayed totals that differ from the sum of their cells because each is rounded independently.

    ``across`` is the difference from the sum of the row's district cells, and ``down`` is the difference from
    the sum of a subtotal's member lines.
    """
    data = Dataset(spark, data_dir)
    columns = data.config.presentation.district_columns | {
        "all_districts": data.config.presentation.districts
    }
    crosstab_df = _build_report_crosstab(
        data, filter_block(data.config.report_rows, MAIN), columns
    )
    differences_df = report.find_rounding_differences(
        crosstab_df, data.config.presentation.district_columns, "all_districts"
    )
    return differences_df.select(
        "bank_date", "row_no", "name", "shown_total", "across", "down"
    )


def balanced_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round monthly main lines by district to whole units so that row, column and grand totals still add up.

    This is controlled rounding: each cell and total is rounded down or up, not necessarily to the nearest unit.
    """
    data = Dataset(spark, data_dir)
    ledger_df = data.usable_rows().withColumn("month", month_start())
    totals_df = line_totals(
        ledger_df, data.config.main_rules, ("month", "line_code", "district")
    )
    return balancing.with_balanced_units(totals_df)


def year_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date, year-to-date and rolling 30-day receipts per line and district.

    Returns a row for each day on which the line had a rule match in the district.
    """
    return periods.compute_running_totals(Dataset(spark, data_dir).line_totals())


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly receipts per line and district with the same month of the prior year.

    Only months with data in both years are compared. ``growth`` is null when the prior-year value is 0.
    """
    data = Dataset(spark, data_dir)
    return periods.compare_year_over_year(data.usable_rows(), data.config.rules)


def line_change_drivers(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """Find the offices and codes that contributed most to each line's month-over-month change.

    ``place`` is the rank by absolute change; offices and codes with no change are excluded.
    """
    data = Dataset(spark, data_dir)
    return periods.find_top_movers(data.usable_rows(), data.config.rules, top)


def district_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by monthly receipts on each main line, with their share of the line total.

    Ties get the same rank. Refunds can push a share below 0 or above 1.
    """
    data = Dataset(spark, data_dir)
    return periods.rank_districts(data.usable_rows(), data.config.main_rules)


def classification_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly receipts and refunds to every level of the budget classification, without applying rules.

    Codes that are not eight digits are grouped as ``unclassified``, so this group and the chapters sum to the
    budget total.
    """
    return periods.roll_up_by_classification(Dataset(spark, data_dir).usable_rows())
