"""Tests for the CLI commands that maintain stored tables and run named queries."""

from pathlib import Path

import pytest

from levybook import cli
from levybook.plans import get_named_queries
from levybook.sinks.stored_table import StoredTable
from tests.builders import (
    MAY_14,
    build_archive,
    contributions,
    drop,
    ledger_row,
    record,
    collect_sorted_rows,
    build_statement,
    write_tables,
)


def test_load_and_refresh_process_drop_folder_incrementally(
    spark, config, tmp_path, out, capsys
):
    def load_and_refresh(files):
        options = [
            "--inbox",
            drop(tmp_path / "inbox", files),
            "--config",
            config.folder,
            "--out",
            out,
            "--year=2024",
        ]
        assert cli.main(["load", *options]) == cli.main(["refresh", *options]) == 0
        return capsys.readouterr()

    first_run = load_and_refresh(
        {
            "FT0105D1.101": build_statement(record(5)),
            "ev.83": build_archive(("a.101", contributions(9))),
        }
    )
    second_run = load_and_refresh(
        {"FT0105C1.101": build_statement(record(7)), "FT0105D2.101": b"made-up junk"}
    )
    assert (first_run.out, second_run.out) == (
        "Dates rebuilt: 2024-05-13\n",
        "Dates rebuilt: 2024-05-12\n",
    )
    assert "quarantine/statements: 1" in second_run.err
    assert collect_sorted_rows(
        StoredTable(spark, f"{out}/ledger").read(), "amount"
    ) == [(5,), (7,)]
    assert collect_sorted_rows(
        StoredTable(spark, f"{out}/contributions").read(), "amount"
    ) == [(9,)]


def test_backfill_respects_stop_before_date(spark, tmp_path, out, capsys):
    data_dir = write_tables(
        tmp_path, ledger_records=[ledger_row(1, 1, 5), ledger_row(2, 1, 5, day=MAY_14)]
    )
    options = [
        "--ledger",
        f"{data_dir}/ledger_records.parquet",
        "--config",
        data_dir,
        "--out",
        out,
    ]
    assert cli.main(["backfill", *options, f"--stop-before={MAY_14}"]) == 0
    assert capsys.readouterr().out == "Dates finished: 1\n"


def test_named_query_accepts_parameters_and_saves_output(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        ledger_records=[ledger_row(1, 1, 5), ledger_row(1, 2, 7, office="102")],
    )
    parameters = ["--set=chapter=1101", "--set=paragraph=", "--set=district=87"]
    assert (
        cli.main(
            ["query", "rule_filter", "--data", data_dir, *parameters, "--save", out]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(out), "amount") == [(7,)]


@pytest.mark.parametrize(
    ("setting", "message"), [("size=3", "it has top"), ("top=many", "not a valid top")]
)
def test_invalid_parameter_reports_error(spark, config, capsys, setting, message):
    assert (
        cli.main(
            ["query", "largest_receipts", "--data", config.folder, "--set", setting]
        )
        == 1
    )
    assert message in capsys.readouterr().err


def test_readme_and_help_list_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in get_named_queries()
        if f"`{name}`:" not in readme or f"{name}:" not in help_text
    ] == []
