"""End-to-end tests for the daily run, from the CLI to the output files."""

import os
from html.parser import HTMLParser
from pathlib import Path
from xml.etree import ElementTree

import pytest

from levybook import cli
from levybook.jobs.snapshots import SnapshotStore
from levybook.plans import daily, inbox
from levybook.plans.sql import get_query_sql
from levybook.presentation import Presentation
from levybook.sinks import html, quarantine
from tests import expected
from tests.builders import (
    MAY_13,
    MAY_14,
    build_archive,
    contributions,
    drop,
    record,
    collect_sorted_rows,
    build_statement,
)

REPORT_COLUMNS_SQL = "d83, d87, d83 + d87, d18, d83 + d87 + d18"


def shown(minor_units, mark=" "):
    return f"{expected.units(minor_units):,}".replace(",", mark)


def run_daily(config, inbox_dir, out, *options):
    return cli.main(
        [
            "daily",
            "--inbox",
            inbox_dir,
            "--config",
            config.folder,
            "--out",
            out,
            "--year=2024",
            *options,
        ]
    )


class FirstCellParser(HTMLParser):
    """Collect the unescaped text of the first data cell in each table row."""

    def __init__(self):
        super().__init__()
        self.texts, self._recent_tags = [], ("", "")

    def handle_starttag(self, tag, attrs):
        self._recent_tags = (self._recent_tags[1], tag)
        if self._recent_tags == ("tr", "td"):
            self.texts.append("")

    def handle_data(self, data):
        if self._recent_tags == ("tr", "td"):
            self.texts[-1] += data


def test_html_reports_include_both_blocks_and_contribution(spark, data_dir, out):
    cells = expected.select(
        data_dir,
        f"SELECT bank_date, block, row_no, style, name, {REPORT_COLUMNS_SQL} FROM inbox_cells",
    )
    rows = [(*row[:5], *map(shown, row[5:])) for row in cells]
    days = {row[0] for row in cells}
    paid_by_date = expected.sum_contributions_by_date(data_dir)
    rows += [
        (day, "contribution", 1, *[""] * 6, shown(paid_by_date[day]))
        for day in days
        if paid_by_date.get(day)
    ]
    expected_rows = [
        (f"bank{day:%m%d}.html", block, row_no, "03.02.2025", f"{day:%d.%m.%Y}", *rest)
        for day, block, row_no, *rest in rows
    ]
    assert collect_sorted_rows(
        daily.html_report_publish(spark, data_dir, out=out)
    ) == sorted(expected_rows)

    assert sorted(os.listdir(f"{out}/reports")) == sorted(
        {row[0] for row in expected_rows}
    )
    parser = FirstCellParser()
    parser.feed(Path(out, "reports", expected_rows[0][0]).read_text(encoding="utf-8"))
    assert sorted(parser.texts) == sorted(
        row[6] for row in expected_rows if row[0] == expected_rows[0][0]
    )


def test_run_summary_matches_written_outputs(spark, awkward_dir, out):
    query = """SELECT bank_date, count(*), sum(records)::BIGINT, min(file_name), any_value(d83 + d87 + d18)
        FROM accepted JOIN inbox_cells USING (bank_date) WHERE block = 'main' AND row_no = 1 GROUP BY ALL"""
    paid_by_date = expected.sum_contributions_by_date(awkward_dir)
    expected_rows = [
        (
            day,
            *counts,
            f"bank{day:%m%d}.html",
            f"bank{day:%m%d}.xml",
            f"bank{day:%Y%m%d}",
            f"{day:%d.%m.%Y}",
        )
        + (
            shown(total, "'"),
            shown(paid_by_date[day], "'") if paid_by_date.get(day) else None,
        )
        for day, *counts, total in expected.select(awkward_dir, query)
    ]
    assert collect_sorted_rows(daily.daily_run(spark, awkward_dir, out=out)) == sorted(
        expected_rows
    )
    assert sorted(os.listdir(f"{out}/reports")) == sorted(
        name for row in expected_rows for name in row[4:6]
    )
    snapshot_summary = SnapshotStore(spark, f"{out}/snapshots").summary().toArrow()
    expected.assert_same_rows(
        snapshot_summary,
        expected.run_sql(awkward_dir, get_query_sql("daily_snapshot_save")),
    )

    xml_bytes = Path(out, "reports", "bank0513.xml").read_bytes()
    names = expected.select(
        awkward_dir, "SELECT name FROM skeleton WHERE block = 'main' ORDER BY row_no"
    )
    assert xml_bytes.startswith(b'<?xml version="1.0" encoding="windows-1251"?>')
    assert "Ґанок &#8322;".encode("cp1251") in xml_bytes
    assert [
        (line.findtext("name"),)
        for line in ElementTree.fromstring(xml_bytes).iterfind("data/line")
    ] == names


def test_raw_files_are_reported_or_quarantined_including_hidden_and_empty_files(
    spark, config, tmp_path, out
):
    files = {
        "FT0105D1.101": build_statement(record(123456700)),
        "ev.83": build_archive(("a.101", contributions(100000))),
        "east desk/_T0105D1.102": build_statement(record(300)),
        "east desk/deep/.T0105D1.102": build_statement(record(400)),
        "east desk/FT0105D2.102": b"",
        "east desk/notes.txt": b"not a statement",
        "2024-05-13/ev.83": build_archive(("a.101", contributions(23400))),
        "undated/ev.83": build_archive(("a.101", contributions(1))),
    }
    (tmp_path / "own.css").write_text("td { width: 100% }")
    style_options = [
        "--no-grouping",
        "--heading=d83=Hills & dales",
        f"--stylesheet={tmp_path}/own.css",
    ]
    assert run_daily(config, drop(tmp_path / "in box", files), out, *style_options) == 0
    page = Path(out, "reports", "bank0513.html").read_text(encoding="utf-8")
    assert (
        "<th>Hills &amp; dales</th><th>87</th>" in page
        and "<style>td { width: 100% }</style>" in page
    )
    assert os.listdir(f"{out}/reports") == ["bank0513.html"]
    assert not os.path.exists(f"{out}/snapshots")
    first_rows_df = html.read_pages(spark, f"{out}/reports").filter("row_no = 1")
    assert collect_sorted_rows(first_rows_df, "block", "total") == [
        ("contribution", "1234"),
        ("footer", "0"),
        ("main", "1234574"),
    ]
    for kind, rejected_row in {
        "statements": ("east desk", "bad_header"),
        "archives": ("undated", "bad_date"),
    }.items():
        assert collect_sorted_rows(
            quarantine.table(spark, out, kind).read(), "folder", "reason"
        ) == [rejected_row]


def test_folder_source_matches_table_source(spark, data_root, tmp_path):
    tables_dir = str(data_root / "sf0.001")
    query = """SELECT folder || '/' || file_name, content FROM statement_files
        UNION ALL SELECT folder || '/' || bank_date || '/ev.83', content FROM contribution_archives"""
    inbox_dir = drop(tmp_path, dict(expected.select(tables_dir, query)))
    ledger_df = inbox.statement_ledger_load(spark, tables_dir, inbox=inbox_dir)
    assert collect_sorted_rows(ledger_df.drop("file_id")) == collect_sorted_rows(
        inbox.statement_scan(spark, tables_dir).drop("file_id")
    )
    contributions_df = daily.contribution_daily_total(
        spark, tables_dir, inbox=inbox_dir
    )
    assert collect_sorted_rows(contributions_df) == collect_sorted_rows(
        daily.contribution_daily_total(spark, tables_dir)
    )


def test_rerun_overwrites_its_dates_even_with_empty_data(spark, config, tmp_path, out):
    deleted_record = record(9, deleted=True)
    initial_files = {
        "FT0105D1.101": build_statement(record(500), deleted_record),
        "FT0105E1.101": build_statement(record(700)),
    }
    options = [
        "--xml",
        "--save-tables",
        "--skip-deleted",
        "--column",
        "north=83",
        "--column",
        "all=83,87",
    ]
    run_daily(config, drop(tmp_path / "first", initial_files), out, *options)
    run_daily(
        config,
        drop(tmp_path / "second", {"FT0105E1.101": build_statement()}),
        out,
        *options,
    )

    exported = [
        ElementTree.parse(f"{out}/reports/bank05{day}.xml").findtext("data/line/raj83")
        for day in (13, 14)
    ]
    assert exported == ["500", "0"]
    snapshots = SnapshotStore(spark, f"{out}/snapshots", Presentation({"north": [83]}))
    ledger_summary_df = snapshots.summary().filter("table_name = 'ledger'")
    assert collect_sorted_rows(
        ledger_summary_df, "bank_date", "row_count", "value_sum"
    ) == [(MAY_13, 1, 500), (MAY_14, 0, 0)]
    pivot_df = snapshots.tables["main_pivot"].read({MAY_13})
    assert collect_sorted_rows(
        pivot_df.filter("line_no <= 20"), "line_code", "north"
    ) == [("L01", 500), ("L02", None)]
    assert collect_sorted_rows(
        snapshots.layouts.read().selectExpr("snapshot_name", "size(lines) AS n")
    ) == [
        ("bank20240513", 9),
        ("bank20240514", 9),
    ]


@pytest.mark.parametrize(
    "files", [{}, {"notes.txt": b"", "FT1005D1.101": build_statement()}]
)
def test_run_without_statements_exits_with_error(
    spark, config, tmp_path, out, capsys, files
):
    assert run_daily(config, drop(tmp_path / "inbox", files), out) == 1
    assert "inbox" in capsys.readouterr().err
