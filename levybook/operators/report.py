"""Build report grids from line totals: district columns, subtotals, zero-filling and rounding.

The inputs are line totals, with at most one per period, line and district. Each period's totals are
collected into a map that populates the configured rows, so the ledger is read once and rows without
data need neither a cross join nor a second pass.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.functions.money import VALUE_TYPE, array_sum, to_units, zero_value
from levybook.operators.rules import line_totals
from levybook.runtime import broadcast_if_small, with_grid

ReportColumns = Mapping[str, Sequence[int]]

# Default report columns, each mapped to the districts that it sums.
REPORT_COLUMNS: ReportColumns = {
    "d83": (83,),
    "d87": (87,),
    "d83_87": (83, 87),
    "d18": (18,),
    "total": (83, 87, 18),
}


def get_single_district_columns(columns: ReportColumns) -> dict[str, int]:
    """Map each single-district column to its district."""
    return {
        name: districts[0] for name, districts in columns.items() if len(districts) == 1
    }


def get_report_districts(columns: ReportColumns) -> list[int]:
    """Return the distinct districts used by ``columns``, in order of first appearance."""
    return list(
        dict.fromkeys(
            district for districts in columns.values() for district in districts
        )
    )


def compute_report_totals(
    rows: DataFrame,
    rules: DataFrame,
    period_col: str = "bank_date",
    districts: Sequence[int] | None = None,
) -> DataFrame:
    """Compute line totals for the report grids, partitioned by period and keeping every period that has rows.

    If ``districts`` is given, rows from other districts only preserve their period, and are aggregated
    before the shuffle.
    """
    if districts is not None:
        rows = rows.withColumn(
            "code", F.when(F.col("district").isin(*districts), F.col("code"))
        )
    return line_totals(
        rows,
        rules,
        (period_col, "line_code", "district"),
        keep_unmatched=True,
        spread_by=period_col,
    )


def _collect_map(key: str, value: Column) -> Column:
    """Aggregate into a map from ``key`` to ``value``, skipping null keys. ``key`` must be unique within its group."""
    return F.map_from_entries(
        F.collect_list(F.when(F.col(key).isNotNull(), F.struct(key, value)))
    )


def _populate_report_rows(
    line_maps: DataFrame, rows: DataFrame, measures: Iterable[str]
) -> DataFrame:
    """Return one row per line map and configured row, summing the ``cells`` of the lines that the row references."""

    def with_cells(row: Column) -> Column:
        cells = F.transform(
            row["line_codes"], lambda code: F.try_element_at("lines", code)
        )
        return row.withField("cells", F.array_compact(cells))

    keys = line_maps.drop("lines").columns
    populated_rows = with_grid(line_maps, "rows", rows).select(
        *keys, F.inline(F.transform("rows", with_cells))
    )
    return populated_rows.withColumns(
        {
            name: array_sum(F.array_compact(F.col("cells")[name]), VALUE_TYPE)
            for name in measures
        }
    )


def build_crosstab(
    totals: DataFrame,
    rows: DataFrame,
    period_col: str = "bank_date",
    columns: ReportColumns = REPORT_COLUMNS,
) -> DataFrame:
    """Build the unrounded report: one row per period and row of ``rows``, with one column per district group.

    ``line_codes`` in ``rows`` lists the lines that each row sums; the other columns are passed through.
    Districts not in ``columns`` and lines not in ``rows`` are excluded.
    """
    # Use a placeholder so that a report without columns still has its periods and rows.
    columns = columns or {"nothing": ()}
    column_sums = [
        F.sum(F.when(F.col("district").isin(*districts), F.col("value"))).alias(name)
        for name, districts in columns.items()
    ]
    cells = totals.groupBy(period_col, "line_code").agg(*column_sums)
    line_maps = cells.groupBy(period_col).agg(
        _collect_map("line_code", F.struct(*columns)).alias("lines")
    )
    return _populate_report_rows(line_maps, rows, columns)


def round_to_units(
    report: DataFrame, columns: Iterable[str] = REPORT_COLUMNS
) -> DataFrame:
    """Round each cell independently as the final step, so rounded cells may not sum to the rounded totals."""
    return report.withColumns({name: to_units(F.col(name)) for name in columns})


def build_rounded_report(
    ledger_rows: DataFrame,
    rules: DataFrame,
    rows: DataFrame,
    columns: ReportColumns,
    period_col: str = "bank_date",
) -> DataFrame:
    """Populate the styled ``rows`` for each period that has ledger rows, rounded to whole units."""
    totals = compute_report_totals(
        ledger_rows, rules, period_col, get_report_districts(columns)
    )
    report = round_to_units(build_crosstab(totals, rows, period_col, columns), columns)
    return report.select(period_col, "block", "row_no", "name", "style", *columns)


def _collect_line_values(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return totals.groupBy(*by).agg(
        _collect_map("line_code", F.struct("value")).alias("lines")
    )


def compute_rows_per_group(
    totals: DataFrame, rows: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the ``value`` of each row of ``rows`` for each ``by`` group present in ``totals``."""
    return _populate_report_rows(_collect_line_values(totals, by), rows, ["value"])


def build_long_table(totals: DataFrame, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Compute ``value`` and ``units`` for every date, row of ``rows`` and key in the single-column ``keys``."""
    (key,) = keys.columns
    maps_by_date = (
        _collect_line_values(totals, ["bank_date", key])
        .groupBy("bank_date")
        .agg(_collect_map(key, F.col("lines")).alias("sheets"))
    )
    maps_with_keys = with_grid(maps_by_date, "keys", keys).withColumn(
        "keys", F.col("keys")[key]
    )
    key_entries = F.transform(
        "keys",
        lambda value: F.struct(
            value.alias(key), F.try_element_at("sheets", value).alias("lines")
        ),
    )
    populated_rows = _populate_report_rows(
        maps_with_keys.select("bank_date", F.inline(key_entries)), rows, ["value"]
    )
    return populated_rows.withColumn("units", to_units(F.col("value")))


def sum_by_district_group(totals: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum line totals per district group. Ungrouped districts are kept under a null group."""
    members = groups.select(
        "group_name", F.explode(F.array_distinct("districts")).alias("district")
    )
    return (
        totals.join(broadcast_if_small(members), "district", "left")
        .groupBy("bank_date", "group_name", "line_code")
        .agg(F.sum("value").alias("value"))
    )


def find_rounding_differences(
    report: DataFrame, columns: ReportColumns = REPORT_COLUMNS, total: str = "total"
) -> DataFrame:
    """Return the :func:`build_crosstab` rows whose rounded total differs from the sum of its rounded parts.

    ``across`` is the difference from the row's district cells, and ``down`` from its member lines' totals.
    """
    rounded_total = to_units(F.col(total))
    rounded_line_totals = F.transform(
        "cells", lambda cell: to_units(F.coalesce(cell[total], zero_value()))
    )
    differences = report.withColumns(
        {
            "shown_total": rounded_total,
            "across": rounded_total
            - sum(
                to_units(F.col(name)) for name in get_single_district_columns(columns)
            ),
            "down": rounded_total - array_sum(rounded_line_totals, "long"),
        }
    )
    return differences.filter((F.col("across") != 0) | (F.col("down") != 0))
