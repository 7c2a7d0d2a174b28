"""Edge case tests for each query, with hand-computed expected results. All rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from levybook.plans import allocation, audit, inbox, reports
from tests.builders import (
    MAY_13,
    MAY_14,
    inbox_file,
    ledger_row,
    record,
    collect_sorted_rows,
    build_statement,
    write_tables,
)

LATER_RECEIVED_AT = datetime(2024, 5, 14, 9)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *, rows=(), files=(), offices=None, **parameters):
        tables = {"ledger_records": rows, "statement_files": files} | (
            {"offices": offices} if offices else {}
        )
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path, **tables), **parameters)
        )

    return run_query


def test_refund_matches_latest_receipt_within_30_day_lookback(run):
    day_30 = date(2024, 6, 12)
    day_31 = date(2024, 6, 13)
    receipts = [
        ledger_row(2, 2, 50),
        ledger_row(2, 1, 50, section="9"),
        ledger_row(3, 1, 50),
    ]
    receipts += [
        ledger_row(1, 1, 50, day=date(2024, 5, 12)),
        ledger_row(4, 1, 50, day=MAY_14, office="102"),
    ]
    refunds = [
        ledger_row(7, 1, -50, day=day_30),
        ledger_row(8, 1, -50, day=day_31),
        *[ledger_row(9, 1, -50)] * 2,
    ]
    null_code_rows = [ledger_row(2, 3, 8, code=None), ledger_row(9, 2, -8, code=None)]
    assert run(audit.refund_matching, rows=receipts + refunds + null_code_rows) == [
        (7, 1, day_30, "101", -50, 2, 1, 30),
        (8, 1, day_31, "101", -50, None, None, None),
        (9, 1, MAY_13, "101", -50, 2, 1, 0),
        (9, 2, MAY_13, "101", -8, None, None, None),
    ]


def test_largest_receipts_breaks_ties_by_key_and_skips_duplicates_and_zeros(run):
    rows = [
        ledger_row(2, 1, 70),
        ledger_row(1, 2, 70),
        *[ledger_row(3, 1, 90)] * 2,
        ledger_row(4, 1, 0),
    ]
    assert run(
        audit.largest_receipts, rows=[*rows, ledger_row(5, 1, -3, code=None)], top=2
    ) == [
        (date(2024, 5, 1), 83, "receipt", 1, 3, 1, MAY_13, "101", "11010100", 90),
        (date(2024, 5, 1), 83, "receipt", 2, 1, 2, MAY_13, "101", "11010100", 70),
        (date(2024, 5, 1), 83, "refund", 1, 5, 1, MAY_13, "101", None, -3),
    ]


def test_monetary_unit_sample_selects_records_at_each_sampling_interval(run):
    rows = [
        ledger_row(1, record_no, amount)
        for record_no, amount in enumerate([24, 1, 1, -40, 60, 13, 4], start=1)
    ]
    assert run(audit.monetary_unit_sample, rows=[*rows, rows[0]], draws=4) == [
        (1, 2, 83, MAY_13, 1, 25, 25, 1),
        (1, 5, 83, MAY_13, 60, 86, 25, 2),
        (1, 7, 83, MAY_13, 4, 103, 25, 1),
    ]


def test_statement_gap_spans_weekends_and_holidays(run):
    thursday, friday, saturday, wednesday = (
        date(2024, 5, day) for day in (9, 10, 11, 15)
    )
    office_rows = [ledger_row(1, 1, 5, day=thursday), ledger_row(2, 1, 5, day=saturday)]
    office_rows.append(ledger_row(3, 1, None, day=wednesday))
    other_office_rows = [
        ledger_row(4, 1, 5, day=friday, office="999"),
        ledger_row(5, 1, 5, day=MAY_14, office="999"),
    ]
    assert run(
        audit.missing_statement_gaps,
        rows=office_rows + other_office_rows,
        offices=[("101", 83, False)],
    ) == [
        ("101", 0, friday, MAY_14, 83, 2, False),
        ("101", 1, thursday, wednesday, 83, 4, True),
    ]


def test_month_and_year_to_date_totals_reset_but_rolling_30_day_total_does_not(run):
    days = [date(2023, 12, 31), date(2024, 1, 29), date(2024, 1, 30), date(2024, 2, 1)]
    assert run(
        reports.year_to_date_totals,
        rows=[ledger_row(n, 1, 10**n, day=day) for n, day in enumerate(days)],
    ) == [
        (days[0], "L01", 83, 1, 1, 1, 1),
        (days[1], "L01", 83, 10, 10, 10, 11),
        (days[2], "L01", 83, 100, 110, 110, 110),
        (days[3], "L01", 83, 1000, 1000, 1110, 1110),
    ]


def test_reconciliation_assigns_each_row_to_first_matching_bucket(run):
    rows = [
        ledger_row(1, 1, 1, office="999"),
        ledger_row(2, 1, 20, office="401"),
        ledger_row(3, 1, 300, code="99"),
    ]
    rows += [
        ledger_row(4, 1, 4000, budget=1, code="11060000"),
        ledger_row(4, 2, 50_001, budget=1, code="11050300"),
    ]
    assert run(
        allocation.ledger_report_reconciliation, rows=[*rows, ledger_row(5, 1, None)]
    ) == [
        (
            MAY_13,
            54_322,
            1,
            20,
            300,
            4000,
            50_001,
            Decimal("33300.666"),
            Decimal("-16700.334"),
        )
    ]


def test_revision_is_diffed_against_previous_accepted_version(run):
    original_records = record(5), record(0, "22222222"), record(4, "33333333")
    files = [
        inbox_file(1, "FT0105D2.101", build_statement(*original_records)),
        inbox_file(2, "FT0105D3.101", build_statement(*reversed(original_records))),
        inbox_file(3, "FT0105D4.101", b""),
        inbox_file(
            4,
            "FT0105D1.101",
            build_statement(
                record(5), record(1), original_records[2], record(0, "44444444")
            ),
            at=LATER_RECEIVED_AT,
        ),
        inbox_file(5, "FT0105D5.101", build_statement(), folder="elsewhere"),
    ]
    assert run(inbox.statement_revision_diff, files=files) == [
        (4, "1", "11010100", 2, MAY_13, "101", "changed", 5, 6),
        (4, "1", "22222222", 2, MAY_13, "101", "removed", 0, None),
        (4, "1", "44444444", 2, MAY_13, "101", "added", None, 0),
    ]
    assert run(inbox.superseded_statement_impact, files=files) == [
        (MAY_13, "101", "L01", 83, 2, 10)
    ]


def test_scope_reconciliation_uses_latest_files_even_if_empty(run):
    files = [
        inbox_file(1, "FT0005D1.101", build_statement(record(999))),
        inbox_file(
            2,
            "FT0005D2.101",
            build_statement(record(5), record(0, "22222222"), record(2, "33333333")),
        ),
        inbox_file(3, "FT0105D1.101", build_statement(record(7))),
        inbox_file(4, "FT1005D1.101", build_statement()),
        inbox_file(5, "FT1105D1.101", build_statement()),
        inbox_file(6, "FT0105E1.101", build_statement(record(1))),
    ]
    assert run(inbox.scope_reconciliation, files=files) == [
        ("desk", MAY_13, "101", 0, 7, 7, 2),
        ("desk", MAY_13, "101", 1, 0, 0, 0),
    ]


def test_rejected_files_add_no_report_date_but_parseable_amounts_count_as_exposure(run):
    files = [
        inbox_file(1, "FT0105D2.102", build_statement()),
        inbox_file(2, "FT0105D1.101", build_statement(record(5), record(b"x"))),
        inbox_file(3, "FT0105E1.101", build_statement(record(70), record(800))[:-20]),
    ]
    assert run(inbox.report_dates, files=files) == [
        (MAY_13, "FT0105D2.102", 1, 1, 1, 3)
    ]
    assert run(inbox.refused_statement_exposure, files=files) == [
        (MAY_13, "101", "L01", 83, 1, 5),
        (MAY_14, "101", "L01", 83, 1, 70),
    ]


def test_ledger_union_preserves_duplicates_and_invalid_rows_with_their_keys(run):
    rows = [
        ledger_row(1, 1, 5),
        ledger_row(1, 1, 5),
        ledger_row(2, 3, None, day=None, office="999", code="1"),
    ]
    assert run(
        inbox.ledger_union,
        rows=rows,
        files=[inbox_file(8, "FT0105D1.102", build_statement(record(6)))],
    ) == [
        *[("history", 1, 1, MAY_13, "101", 83, 0, "1", "1101", "01", "00", 5)] * 2,
        ("history", 2, 3, None, "999", None, 0, "1", "1", "", "", None),
        ("inbox", 8, 1, MAY_13, "102", 87, 0, "1", "1101", "01", "00", 6),
    ]
