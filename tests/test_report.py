"""Tests for the report against hand-calculated values, and for allocation invariants."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from levybook.operators import report, rules
from levybook.operators.layout import FOOTER, filter_to_block_lines
from levybook.operators.ledger import usable_rows
from levybook.plans import daily
from levybook.plans.dataset import Dataset
from tests.builders import (
    MAY_13,
    clause,
    create_df,
    inbox_file,
    ledger_row,
    record,
    collect_sorted_rows,
    build_statement,
    write_tables,
)

# Office, budget, section, code and amount.
RECORDS = [
    ("101", 0, "1", "11010100", 250),  # a tie that rounds down
    ("102", 0, "1", "11010100", 250),
    ("301", 0, "1", "11010100", 350),  # a tie that rounds up
    ("401", 0, "1", "11010100", 999),  # a district without a report column
    ("101", 0, "3", "11020400", 1001),  # allocated to two lines
    ("101", 0, "1", "11020401", -300),
    ("101", 0, "1", "11020400", 7777),  # wrong article
    ("102", 0, "3", "11030200", 123456700),  # matches four rules
    ("301", 1, "1", "11040100", 5000),
    ("101", 1, "1", "11040100", 6000),  # wrong district
    ("101", 1, "4", "11040100", 7000),
    ("101", 1, "4", "11040100", 7000),  # identical records are not deduplicated
    ("301", 1, "2", "11050300", 1000),  # partially offset by a negative weight
    ("102", 1, "2", "11050100", -40),  # displayed as 0, not -0
    ("301", 1, "1", "11060100", 4242),  # matches a rule whose line is not in the layout
]
# Name, style, exact minor units in districts 83, 87 and 18, and the rounded 83 + 87 and total.
EXPECTED_REPORT = [
    ("Sales tax", "", "250", "250", "350", 5, 8),
    ("Profit tax", "", "600.9", "0", "0", 6, 6),
    ("of which advances", "single italic", "900.9", "0", "0", 9, 9),
    ("Income tax, state", "", "0", "154320875", "0", 1543209, 1543209),
    ("STATE", "double", "850.9", "154321125", "350", 1543220, 1543223),
    ("Income tax, local", "", "0", "92592525", "0", 925925, 925925),
    ("PROPERTY", "emphasis", "14000", "-40", "5666", 140, 196),
    ("Buildings", "", "14000", "0", "5000", 140, 190),
    ("Land", "", "0", "-40", "666", 0, 6),
    ("Line without rules", "", "0", "0", "0", 0, 0),
    ("LOCAL", "double", "14000", "92592485", "5666", 926065, 926122),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    records_by_file = defaultdict(list)
    for office, budget, section, code, amount in RECORDS:
        records_by_file[f"FT{budget}{int(office != '301')}05D1.{office}"].append(
            record(amount, code, section)
        )
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        statement_files=[
            inbox_file(n, name, build_statement(*records))
            for n, (name, records) in enumerate(records_by_file.items())
        ],
        ledger_records=[
            ledger_row(
                1, n, amount, office=office, budget=budget, section=section, code=code
            )
            for n, (office, budget, section, code, amount) in enumerate(RECORDS)
        ],
    )


def test_daily_report_matches_expected_rounded_values(spark, folder):
    report_rows = collect_sorted_rows(
        daily.daily_revenue_report(spark, folder),
        "row_no",
        "name",
        "style",
        "d83_87",
        "total",
    )
    assert report_rows == [
        (row_no, *row[:2], *row[5:])
        for row_no, row in enumerate(EXPECTED_REPORT, start=1)
    ]


def test_xml_export_matches_expected_exact_values(spark, folder):
    exported_rows = collect_sorted_rows(
        daily.xml_report_export(spark, folder), "row_no", "raj83", "raj87", "raj18"
    )
    assert exported_rows == [
        (row_no, *map(Decimal, row[2:5]))
        for row_no, row in enumerate(EXPECTED_REPORT, start=1)
    ]


def test_footer_report_matches_expected_values(spark, folder):
    footer_rows = collect_sorted_rows(daily.daily_footer_report(spark, folder))
    assert footer_rows == [
        (MAY_13, 1, "F01", "Income tax, 60%", 0, 740740, 740740, 0, 740740)
    ]


def test_totals_can_be_filtered_by_block(spark, folder):
    dataset = Dataset(spark, folder)
    totals_df = rules.line_totals(dataset.usable_rows(), dataset.config.rules)
    assert collect_sorted_rows(
        filter_to_block_lines(totals_df, dataset.config.layout, FOOTER)
    ) == [("F01", MAY_13, 87, 74074020)]


def test_crosstab_supports_custom_district_columns(spark, folder):
    dataset = Dataset(spark, folder)
    totals_df = report.compute_report_totals(
        dataset.usable_rows(), dataset.config.rules
    )
    crosstab_df = report.build_crosstab(
        totals_df,
        dataset.config.report_rows,
        columns={"far": [55], "ends": [55, 18], "none": []},
    )
    assert collect_sorted_rows(
        crosstab_df.filter("line_code = 'L01'"), "far", "ends", "none"
    ) == [(999, 1349, 0)]


def test_ad_hoc_rule_matches_same_rows_as_configured_rule(spark, folder):
    ledger_df = Dataset(spark, folder).usable_rows()
    filtered_df = rules.filter_by_rule(
        ledger_df, budget=1, chapter="1104", section="4", article="00", district=83
    )
    rules_df = rules.flatten(
        create_df(
            spark, "tax_rules", [(1, "L", [clause(1, "1104", "4", None, "00", 83)])]
        )
    )
    assert (
        collect_sorted_rows(filtered_df, "record_no")
        == collect_sorted_rows(rules.match(ledger_df, rules_df), "record_no")
        == [(10,), (11,)]
    )


def test_decimal_weights_avoid_floating_point_error_on_rounding_ties(spark, config):
    ledger_df = usable_rows(
        create_df(spark, "ledger_records", [ledger_row(1, 1, 3000)]), config.offices
    )
    rules_df = rules.flatten(
        create_df(spark, "tax_rules", [(1, "L", [clause(0, "1101", coef="0.55")])])
    )
    assert collect_sorted_rows(
        report.round_to_units(rules.line_totals(ledger_df, rules_df), ["value"]),
        "value",
    ) == [(16,)]


def test_duplicating_and_repartitioning_ledger_doubles_every_total(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    ledger_df = dataset.usable_rows()
    doubled_df = rules.line_totals(
        ledger_df.union(ledger_df).repartition(7), dataset.config.rules
    )
    assert collect_sorted_rows(doubled_df) == [
        (*key, 2 * value) for *key, value in collect_sorted_rows(dataset.line_totals())
    ]


def test_weights_summing_to_one_preserve_total_amount(spark, awkward_dir):
    rule_rows = [
        (n, f"L{n}", [clause(0, "1101", coef=coef)])
        for n, coef in enumerate(["0.333333", "0.7", "-0.033333"])
    ]
    ledger_df = Dataset(spark, awkward_dir).usable_rows()
    allocated_df = rules.line_totals(
        ledger_df, rules.flatten(create_df(spark, "tax_rules", rule_rows))
    ).agg(F.sum("value"))
    assert collect_sorted_rows(allocated_df) == collect_sorted_rows(
        rules.filter_by_rule(ledger_df, budget=0, chapter="1101").agg(F.sum("amount"))
    )
