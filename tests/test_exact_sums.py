"""Tests that sums stay exact when partial sums exceed 64 bits and raise when the total does. Amounts are synthetic."""

import pytest
from pyspark.errors import PySparkException

from levybook.plans import get_named_queries
from tests.builders import (
    build_archive,
    contributions,
    inbox_archive,
    inbox_file,
    record,
    collect_sorted_rows,
    build_statement,
    write_tables,
)

LARGE_AMOUNT = 10**15 - 1


def tables(folder, amounts):
    archives = [
        build_archive(("a.101", contributions(*amounts))),
        build_archive(("b.101", contributions(100))),
    ]
    content = build_statement(*(record(amount) for amount in amounts))
    files = [
        inbox_file(1, "FT0105D1.401", content),
        inbox_file(2, "FT0105D2.401", content),
    ]
    return write_tables(
        folder,
        contribution_archives=[*map(inbox_archive, (1, 2), archives)],
        statement_files=files,
    )


@pytest.fixture(scope="module")
def cancelling(spark, tmp_path_factory):
    return tables(
        tmp_path_factory.mktemp("cancelling"),
        [LARGE_AMOUNT] * 10_000 + [-LARGE_AMOUNT] * 10_000 + [700],
    )


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        ("contribution_daily_total", "amount", [800]),
        ("archive_member_scan", "amount", [100, 700]),
        ("contribution_to_tax_ratio", "contribution", [800]),
        ("stream_contribution_total", "amount", [800]),
        ("statement_file_triage", "amount", [700, 700]),
        ("duplicate_statement_files", "amount", [700]),
        ("stream_latest_statements", "amount", [700]),
        ("html_report_publish", "total", ["0"] * 12 + ["8"]),
    ],
)
def test_large_offsetting_amounts_sum_exactly(
    spark, cancelling, query, column, expected
):
    assert [
        value
        for (value,) in collect_sorted_rows(
            get_named_queries()[query](spark, cancelling), column
        )
    ] == expected


@pytest.mark.parametrize(
    "query",
    ["contribution_daily_total", "archive_member_scan", "statement_file_triage"],
)
def test_total_overflowing_64_bits_raises(spark, tmp_path, query):
    with pytest.raises(
        PySparkException, match="The sum 9999999999999990[01]00 does not fit in 64 bits"
    ):
        get_named_queries()[query](
            spark, tables(tmp_path, [LARGE_AMOUNT] * 10_000)
        ).collect()
