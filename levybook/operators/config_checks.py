"""Validate the configuration to catch mistakes that would silently drop amounts or rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.functions.codes import LOCAL_BUDGET, STATE_BUDGET, is_digits
from levybook.operators.layout import MAIN, MARKER_OFFSET, filter_block, report_rows
from levybook.operators.report import (
    REPORT_COLUMNS,
    ReportColumns,
    get_report_districts,
)
from levybook.operators.rules import MATCH_FIELDS, explode_clauses
from levybook.runtime import broadcast_if_small

# Expected number of digits in each string field of a clause.
_FIELD_DIGITS = {"chapter": 4, "section": 1, "paragraph": 2, "article": 2}


def _find_missing_references(
    df: DataFrame, column: str, reference: DataFrame
) -> DataFrame:
    """Return the rows of ``df`` whose non-null ``column`` value is missing from ``reference``."""
    return df.filter(F.col(column).isNotNull()).join(
        broadcast_if_small(reference.select(column)), column, "anti"
    )


def _explode_failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return a generator column that emits the name of each check whose failure condition is true."""
    return F.explode(
        F.array_compact(
            F.array(*[F.when(failed, name) for name, failed in checks.items()])
        )
    )


def check_config_integrity(
    *,
    offices: DataFrame,
    entries: DataFrame,
    layout: DataFrame,
    subtotals: DataFrame,
    placements: DataFrame,
    styles: DataFrame,
    columns: ReportColumns = REPORT_COLUMNS,
) -> DataFrame:
    """Return one row per integrity violation across the configuration tables, as ``finding`` and ``subject``."""
    clauses = explode_clauses(entries)
    main_lines = filter_block(layout, MAIN)
    members = subtotals.withColumn("line_no", F.explode("line_nos"))
    markers = styles.withColumn("marker", F.explode("markers"))
    line_count = main_lines.agg(F.count("*")).scalar()
    row_count = (
        filter_block(report_rows(layout, subtotals, placements), MAIN)
        .agg(F.count("*"))
        .scalar()
    )
    marker_in_range = F.col("marker").between(
        1 - MARKER_OFFSET, row_count - MARKER_OFFSET
    )
    placement_in_range = F.col("after_pos").between(0, line_count - 1)
    is_report_district = F.col("district").isin(get_report_districts(columns))
    duplicate_clauses = (
        clauses.groupBy("line_code", *MATCH_FIELDS, "coef").count().filter("count > 1")
    )

    violations = {
        "line_not_in_layout": _find_missing_references(
            entries, "line_code", layout
        ).select("line_code"),
        "line_without_clauses": _find_missing_references(
            layout, "line_code", clauses
        ).select("line_code"),
        "repeated_clause": duplicate_clauses.select("line_code"),
        "unknown_district": _find_missing_references(
            clauses, "district", offices
        ).select("district"),
        "district_without_column": offices.filter(~is_report_district).select(
            "district"
        ),
        "missing_member": _find_missing_references(
            members, "line_no", main_lines
        ).select("subtotal_id"),
        "unplaced_subtotal": _find_missing_references(
            subtotals, "subtotal_id", placements
        ).select("subtotal_id"),
        "unknown_subtotal": _find_missing_references(
            placements, "subtotal_id", subtotals
        ).select("subtotal_id"),
        "placement_out_of_range": placements.filter(~placement_in_range).select(
            "subtotal_id"
        ),
        "marker_out_of_range": markers.filter(~marker_in_range).select("style"),
    }
    findings = (
        df.select(
            F.lit(finding).alias("finding"), df[0].cast("string").alias("subject")
        )
        for finding, df in violations.items()
    )
    return reduce(DataFrame.unionByName, findings).distinct()


def validate_rule_file(
    entries: DataFrame, layout: DataFrame, offices: DataFrame
) -> DataFrame:
    """Return one row per format violation in a rule file. Entry-level violations have ``clause_no`` 0."""
    entry_checks = {
        "missing_line": F.col("line_code").isNull(),
        "no_clauses": F.col("clauses").isNull() | (F.size("clauses") == 0),
    }
    entry_clause_no = F.lit(0).alias("clause_no")
    entry_errors = entries.select(
        "entry_no",
        entry_clause_no,
        _explode_failed_checks(entry_checks).alias("problem"),
    )
    line_errors = _find_missing_references(entries, "line_code", layout).select(
        "entry_no", entry_clause_no, F.lit("unknown_line")
    )

    clause = F.col("clause")
    malformed = {
        field: ~is_digits(clause[field], digits)
        for field, digits in _FIELD_DIGITS.items()
    }
    malformed["budget"] = ~clause["budget"].isin(STATE_BUDGET, LOCAL_BUDGET)
    for required_field in ("budget", "chapter"):
        malformed[required_field] |= (
            clause.isNotNull() & clause[required_field].isNull()
        )
    clause_checks = {
        "null_clause": clause.isNull(),
        **{f"bad_{field}": failed for field, failed in malformed.items()},
    }
    clauses = entries.select(
        "entry_no", F.posexplode("clauses").alias("position", "clause")
    ).withColumns({"clause_no": F.col("position") + 1, "district": clause["district"]})
    clause_errors = clauses.select(
        "entry_no", "clause_no", _explode_failed_checks(clause_checks).alias("problem")
    )
    district_errors = _find_missing_references(clauses, "district", offices).select(
        "entry_no", "clause_no", F.lit("unknown_district")
    )
    return reduce(
        DataFrame.union, [entry_errors, line_errors, clause_errors, district_errors]
    )
