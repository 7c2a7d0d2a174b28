"""Tests for exactly-once loading from a drop folder as files are added, changed or removed. Files are synthetic."""

import os
from pathlib import Path

import pytest

from levybook.configuration import Configuration
from levybook.jobs.loading import ContributionLoad, StatementLoad
from levybook.jobs.totals import InboxTotals
from levybook.sources.folders import DropFolder
from tests import builders
from tests.builders import (
    MAY_13,
    MAY_14,
    YEAR,
    drop,
    create_df,
    inbox_file,
    record,
    collect_sorted_rows,
    build_statement,
)
from tests.faults import stop_before_commit


def build_payment_archive(amount):
    return builders.build_archive(("a.101", builders.contributions(amount)))


@pytest.fixture
def deliver(spark, tmp_path):
    return lambda files: DropFolder(spark, drop(tmp_path / "inbox", files), YEAR)


@pytest.fixture
def load_table(spark, config, out):
    def load(*files, config=config, **options):
        job = StatementLoad(config, out, YEAR)
        ledger = job.run(
            create_df(spark, "statement_files", [inbox_file(*file) for file in files]),
            **options
        )
        return collect_sorted_rows(
            ledger.read(), "file_id", "amount"
        ), collect_sorted_rows(job.refused.read(), "file_id", "reason")

    return load


def test_archive_keeps_its_date_until_overwritten_with_new_content(
    config, deliver, out
):
    def load(files):
        payments = ContributionLoad(config, out).run(
            deliver(files).contribution_archives()
        )
        return collect_sorted_rows(payments.read(), "bank_date", "amount")

    original_archive = build_payment_archive(900)
    assert load({"ev.83": original_archive}) == []
    assert load({"FT0105D1.101": build_statement()}) == [(MAY_13, 900)]
    assert (
        load({"FT0105E1.101": build_statement()})
        == load({"ev.83": original_archive})
        == [(MAY_13, 900)]
    )
    assert load({"ev.83": build_payment_archive(40)}) == [(MAY_13, 900), (MAY_14, 40)]
    assert load({"ev.83": build_payment_archive(41)}) == [(MAY_13, 900), (MAY_14, 41)]
    assert collect_sorted_rows(ContributionLoad(config, out).refused.read()) == []


def test_overwritten_statement_replaces_records_and_totals(config, deliver, out):
    deliver({"FT0105D2.101": build_statement(record(1))})
    for amount in (5, 500):
        files_df = deliver(
            {"FT0105D1.101": build_statement(record(amount))}
        ).statement_files()
        InboxTotals(config, out, YEAR).refresh(files_df)
        assert collect_sorted_rows(
            StatementLoad(config, out, YEAR).run(files_df).read(), "amount"
        ) == [(1,), (amount,)]
        assert collect_sorted_rows(InboxTotals(config, out, YEAR).read(), "value") == [
            (1 + amount,)
        ]


def test_unchanged_and_unselected_files_are_not_opened(config, deliver, tmp_path, out):
    initial_files = {
        "FT0105D1.101": build_statement(record(5)),
        "FT0105D2.101": b"junk",
        "FT0005D1.101": build_statement(record(6)),
    }
    StatementLoad(config, out, YEAR).run(deliver(initial_files).statement_files())
    paths_before = set(Path(out).rglob("*"))
    StatementLoad(config, out, YEAR).run(deliver({}).statement_files())
    assert set(Path(out).rglob("*")) == paths_before

    files_df = deliver({"FT0105E1.101": build_statement(record(7))}).statement_files()
    for name in initial_files:
        os.remove(tmp_path / "inbox" / name)
    assert collect_sorted_rows(
        StatementLoad(config, out, YEAR).run(files_df).read(), "amount"
    ) == [(5,), (7,)]


def test_ledger_and_quarantine_reflect_updated_and_withdrawn_files(load_table):
    valid_file = (1, "FT0105D1.101", build_statement(record(10)))
    other_file = (3, "FT0105E1.101", build_statement(record(30)))
    assert load_table(valid_file, (2, "FT0105D2.101", b""), other_file) == (
        [(1, 10), (3, 30)],
        [(2, "bad_header")],
    )
    corrupt_file = (1, "FT0105D1.101", build_statement(record(b"x")))
    fixed_file = (2, "FT0105D2.101", build_statement(record(20)))
    assert load_table(corrupt_file, fixed_file) == (
        [(2, 20), (3, 30)],
        [(1, "bad_amount")],
    )
    assert load_table(fixed_file, withdraw=True) == ([(2, 20)], [])
    assert load_table(other_file) == ([(2, 20), (3, 30)], [])


def test_run_interrupted_before_commit_has_no_effect(load_table):
    original_file, updated_file = (
        (1, "FT0105D1.101", build_statement(record(amount))) for amount in (5, 500)
    )
    load_table(original_file)
    with stop_before_commit("out put/ledger"):
        load_table(updated_file, (2, "FT0105D2.101", b""))
    assert load_table(original_file) == ([(1, 5)], [])
    assert load_table(updated_file) == ([(1, 500)], [])


def test_rejected_file_loads_once_its_office_is_configured(spark, load_table, tmp_path):
    file = (1, "FT0105D1.999", build_statement(record(5)))
    assert load_table(file) == ([], [(1, "unknown_office")])
    updated_config = Configuration(
        spark, builders.write_tables(tmp_path / "wider", offices=[("999", 83, False)])
    )
    assert load_table(file, config=updated_config) == ([(1, 5)], [])
