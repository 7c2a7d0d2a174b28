"""Tests that custom columns, headings and wording are applied to every output. Data is synthetic."""

from pathlib import Path
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from levybook import cli
from levybook.plans import daily, live, reports, upkeep
from levybook.sinks import html
from levybook.sinks.stored_table import StoredTable
from tests import builders
from tests.builders import (
    drop,
    inbox_archive,
    inbox_file,
    ledger_row,
    record,
    collect_sorted_rows,
    build_statement,
    write_tables,
)

# Amount received per office. The offices belong to districts 83, 87, 18 and 55.
AMOUNTS = {"101": 250, "102": 1250, "301": 30_000, "401": -700_000}
FILES = {
    f"FT0105D1.{office}": build_statement(record(amount))
    for office, amount in AMOUNTS.items()
}


def tables(folder, **extra_tables):
    return write_tables(
        folder,
        statement_files=[
            inbox_file(file_id, *file) for file_id, file in enumerate(FILES.items())
        ],
        contribution_archives=[
            inbox_archive(
                1, builders.build_archive(("a.101", builders.contributions(123_400)))
            )
        ],
        ledger_records=[
            ledger_row(int(office), 1, amount, office=office)
            for office, amount in AMOUNTS.items()
        ],
        **extra_tables,
    )


@pytest.fixture(scope="module")
def other_installation(spark, tmp_path_factory):
    folder = tables(tmp_path_factory.mktemp("other"))
    districts = pa.array([[55], [83, 87]], pa.list_(pa.int32()))
    columns = {
        "seq": [2, 1],
        "name": ["far", "north"],
        "heading": [None, "N & W"],
        "districts": districts,
    }
    pq.write_table(pa.table(columns), f"{folder}/report_columns.parquet")
    pq.write_table(
        pa.table({"term": ["bank_date"], "text": ["за <день>"]}),
        f"{folder}/report_wording.parquet",
    )
    return folder


@pytest.mark.parametrize(
    "query",
    [
        daily.daily_revenue_report,
        reports.monthly_revenue_report,
        upkeep.report_backfill_resume,
        live.stream_daily_report,
    ],
)
def test_every_report_uses_configured_columns(spark, other_installation, query):
    report_df = query(spark, other_installation)
    assert "d83" not in report_df.columns
    assert collect_sorted_rows(
        report_df.filter("name = 'Sales tax'"), "north", "far"
    ) == [(15, -7000)]


def test_html_report_uses_configured_headings_and_wording(
    spark, other_installation, out
):
    daily.html_report_publish(spark, other_installation, out=out)
    page = Path(out, "reports", "bank0513.html").read_text(encoding="utf-8")
    assert (
        "<th>Receipt</th><th>N &amp; W</th><th>55</th>" in page
        and "за &lt;день&gt; <b" in page
    )


def test_multi_district_column_exports_and_saves_each_district(
    spark, config, tmp_path, out
):
    options = [
        "--inbox",
        drop(tmp_path / "inbox", FILES),
        "--config",
        config.folder,
        "--out",
        out,
        "--year=2024",
    ]
    assert (
        cli.main(["daily", *options, "--xml", "--save-tables", "--column=north=83,87"])
        == 0
    )
    line = ElementTree.parse(f"{out}/reports/bank0513.xml").find("data/line")
    assert [(child.tag, child.text) for child in line] == [
        ("name", "Sales tax"),
        ("raj83", "250"),
        ("raj87", "1250"),
    ]
    pivot_df = StoredTable(spark, f"{out}/snapshots/main_pivot").read()
    assert collect_sorted_rows(
        pivot_df.filter("line_code = 'L01'"), "district_83", "district_87"
    ) == [(250, 1250)]


def test_district_groups_become_columns(spark, tmp_path):
    groups = [("b <all>", [87, 83, 83, None, 7]), ("Z", []), ("a", [55, 83])]
    cells_df = daily.configured_column_publish(
        spark, tables(tmp_path, district_groups=groups)
    )
    first_rows_df = cells_df.filter("row_no = 1 AND block != 'footer'")
    assert collect_sorted_rows(
        first_rows_df, "file_name", "name", "column_no", "heading", "value"
    ) == [
        ("bank0513.html", "", 1, "Внески & dues", 1234),
        ("bank0513.html", "Sales tax", 1, "Z", 0),
        ("bank0513.html", "Sales tax", 2, "a", -6998),
        ("bank0513.html", "Sales tax", 3, "b <all>", 15),
        ("bank0513.xml", "Sales tax", 1, "raj7", 0),
        ("bank0513.xml", "Sales tax", 2, "raj55", -700_000),
        ("bank0513.xml", "Sales tax", 3, "raj83", 250),
        ("bank0513.xml", "Sales tax", 4, "raj87", 1250),
    ]
    assert cells_df.count() == 12 * 3 + 1 + 11 * 4


def test_returns_only_contribution_without_district_groups(spark, tmp_path):
    assert collect_sorted_rows(
        daily.configured_column_publish(spark, tables(tmp_path)), "block"
    ) == [("contribution",)]


def test_historical_reports_from_loaded_folder_match_html_reports(
    spark, config, tmp_path, out
):
    pytest.importorskip("yaml")
    inbox_dir = drop(
        tmp_path / "inbox", FILES | {"FT0105E1.101": build_statement(record(250))}
    )
    path_options = ["--config", out, "--out", out]
    for command in (
        ["export-config", "--config", config.folder, "--yaml", f"{tmp_path}/documents"],
        ["import-config", "--config", out, "--yaml", f"{tmp_path}/documents"],
        ["load", "--inbox", inbox_dir, "--year=2024", *path_options],
        ["daily", "--inbox", inbox_dir, "--year=2024", "--no-grouping", *path_options],
        ["backfill", "--ledger", f"{out}/ledger", *path_options],
    ):
        assert cli.main(command) == 0

    select_exprs = [
        "block",
        "row_no",
        "name",
        "bigint(d83) AS d83",
        "bigint(total) AS total",
    ]
    backfilled_df = StoredTable(spark, f"{out}/daily_reports").read()
    assert collect_sorted_rows(
        backfilled_df.selectExpr(
            "date_format(bank_date, 'dd.MM.yyyy') AS day", *select_exprs
        )
    ) == collect_sorted_rows(
        html.read_pages(spark, f"{out}/reports").selectExpr("date_label", *select_exprs)
    )
    assert collect_sorted_rows(
        reports.monthly_revenue_report(spark, out).filter("name = 'Sales tax'"),
        "d83",
        "total",
    ) == [(5, 318)]
