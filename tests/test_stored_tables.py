"""Tests for stored tables and for failure recovery in the jobs that rely on them."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from levybook.errors import StorageError
from levybook.jobs.backfill import backfill
from levybook.jobs.ledger_upkeep import MergedLedger, compact_ledger
from levybook.jobs.totals import InboxTotals, LedgerTotals
from levybook.sinks import quarantine
from levybook.sinks.stored_table import StoredTable
from tests.builders import (
    MAY_13,
    MAY_14,
    YEAR,
    create_df,
    inbox_file,
    ledger_row,
    record,
    collect_sorted_rows,
    build_statement,
)
from tests.faults import stop_before_commit


def create_dated_df(spark, *rows):
    return spark.createDataFrame(rows, "bank_date date, amount int")


def list_files_recursive(folder):
    return set(Path(folder).rglob("*"))


def test_replace_overwrites_only_specified_partitions(spark, out):
    may_15 = date(YEAR, 5, 15)
    StoredTable(spark, out, "bank_date").append(
        create_dated_df(spark, (None, 0), (MAY_13, 1), (MAY_14, 2), (may_15, 3))
    )
    files_before = list_files_recursive(out)
    StoredTable(spark, out, "bank_date").replace(
        create_dated_df(spark, (MAY_14, 20)), {MAY_14, may_15}
    )

    table = StoredTable(spark, out, "bank_date")
    assert collect_sorted_rows(table.read()) == [(None, 0), (MAY_13, 1), (MAY_14, 20)]
    assert collect_sorted_rows(table.read({None, may_15})) == [(None, 0)]
    assert collect_sorted_rows(table.read(set())) == []
    assert files_before <= list_files_recursive(out)
    assert [folder[-10:] for folder in table.obsolete_folders()] == [
        "2024-05-14",
        "2024-05-15",
    ]


def test_failed_write_leaves_table_unchanged(spark, out):
    table = StoredTable(spark, out, "bank_date")
    table.append(create_dated_df(spark, (MAY_13, 1)))
    with pytest.raises(PySparkException):
        table.overwrite(
            create_dated_df(spark, (MAY_13, 2)).withColumn(
                "amount", F.raise_error("lost").cast("int")
            )
        )
    assert collect_sorted_rows(StoredTable(spark, out).read()) == [(MAY_13, 1)]


def test_append_is_idempotent_per_batch_id_in_any_order(spark, out):
    for batch_id in (5, 1, 5, 3, 2, 1, 3):
        StoredTable(spark, out).append(
            create_dated_df(spark, (MAY_13, batch_id)), batch_id
        )
    table = StoredTable(spark, out)
    assert collect_sorted_rows(table.read(), "amount") == [(1,), (2,), (3,), (5,)]
    assert [batch_id for batch_id in range(7) if table.has_batch(batch_id)] == [
        1,
        2,
        3,
        5,
    ]


def test_appends_are_compacted_and_opening_table_does_not_list_commits(
    spark, out, monkeypatch
):
    monkeypatch.setattr("levybook.sinks.stored_table._FOLDERS_PER_MERGE", 3)
    for amount in range(12):
        single_row_df = spark.range(amount, amount + 1).withColumn(
            "bank_date", F.lit(MAY_13)
        )
        StoredTable(spark, out, "bank_date").append(single_row_df)
    monkeypatch.setattr("levybook.files.list_names", None)
    table = StoredTable(spark, out)
    assert (table.version, len(table.read().inputFiles())) == (12, 4)
    assert collect_sorted_rows(table.read(), "id") == [
        (amount,) for amount in range(12)
    ]


def test_stale_writer_is_rejected(spark, out):
    first_writer = StoredTable(spark, out)
    stale_writer = StoredTable(spark, out)
    first_writer.append(create_dated_df(spark, (MAY_13, 1)))
    with pytest.raises(StorageError):
        stale_writer.append(create_dated_df(spark, (MAY_13, 2)))
    assert collect_sorted_rows(StoredTable(spark, out).read()) == [(MAY_13, 1)]


def test_schema_mismatch_is_rejected_on_append_but_allowed_on_overwrite(spark, out):
    table = StoredTable(spark, out)
    table.append(create_dated_df(spark, (MAY_13, 1)))
    with pytest.raises(StorageError, match="columns"):
        table.append(spark.range(1))
    table.overwrite(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_late_files_rebuild_only_affected_dates(spark, config, out):
    def refresh(files):
        return InboxTotals(config, out, YEAR).refresh(
            create_df(spark, "statement_files", files)
        )

    early_files = [
        inbox_file(1, "FT0105D1.101", build_statement(record(10))),
        inbox_file(2, "FT0105E1.101", build_statement(record(20))),
    ]
    late_files = [
        inbox_file(3, "FT0105E2.101", build_statement(record(5))),
        inbox_file(4, "FT0105D2.101", b""),
    ]
    assert refresh(early_files) == {MAY_13, MAY_14}
    with stop_before_commit("seen_files"):
        refresh(early_files + late_files)
    assert refresh(early_files + late_files) == {MAY_14}

    written_files = list_files_recursive(out)
    assert refresh(early_files + late_files) == set()
    assert list_files_recursive(out) == written_files
    totals_df = InboxTotals(config, out, YEAR).read()
    assert collect_sorted_rows(totals_df, "bank_date", "value", "run_no") == [
        (MAY_13, 10, 1),
        (MAY_14, 25, 2),
    ]


def test_retried_ledger_batch_is_counted_exactly_once(spark, config, out):
    def add_batch(batch_id, amount):
        LedgerTotals(config, out).add_batch(
            create_df(spark, "ledger_records", [ledger_row(batch_id, 1, amount)]),
            batch_id,
        )

    add_batch(1, 100)
    with stop_before_commit("ledger_totals"):
        add_batch(2, 20)
    assert collect_sorted_rows(LedgerTotals(config, out).read(), "value") == [(100,)]
    add_batch(2, 20)
    add_batch(2, 20)
    assert collect_sorted_rows(
        LedgerTotals(config, out).read(), "value", "first_batch", "last_batch"
    ) == [(120, 1, 2)]


def test_backfill_reprocesses_partially_written_date(spark, config, out):
    rows = [
        ledger_row(1, 1, 100),
        ledger_row(2, 1, 200, day=MAY_14),
        ledger_row(2, 2, None, day=MAY_14),
    ]
    ledger_df = create_df(
        spark,
        "ledger_records",
        [*rows, ledger_row(3, 1, 5, day=None), ledger_row(4, 1, 5, office="999")],
    )
    assert backfill(ledger_df, config, out, stop_before=MAY_14).partitions == {MAY_13}
    with stop_before_commit("daily_reports"):
        backfill(ledger_df, config, out)

    first_rows_df = (
        backfill(ledger_df, config, out).read().filter("block = 'main' AND row_no = 1")
    )
    assert collect_sorted_rows(first_rows_df, "bank_date", "total", "attempt") == [
        (MAY_13, 1, 1),
        (MAY_14, 2, 2),
    ]
    quarantined_df = quarantine.table(spark, out, quarantine.LEDGER_ROWS).read()
    assert collect_sorted_rows(quarantined_df, "statement_id", "reason") == [
        (2, "no_amount"),
        (3, "no_date"),
        (4, "unknown_office"),
    ]


def test_backfill_preserves_steps_committed_before_failure(spark, config, out):
    ledger_df = create_df(
        spark,
        "ledger_records",
        [ledger_row(1, 1, 100), ledger_row(2, 1, 200, day=MAY_14)],
    )
    with stop_before_commit("daily_reports", after=1):
        backfill(ledger_df, config, out, dates_per_step=1)
    attempts_df = (
        backfill(ledger_df, config, out)
        .read()
        .select("bank_date", "attempt")
        .distinct()
    )
    assert collect_sorted_rows(attempts_df) == [(MAY_13, 1), (MAY_14, 2)]


def test_statement_upsert_is_atomic_and_idempotent(spark, config, out):
    existing_rows = [
        ledger_row(1, 1, 1),
        ledger_row(2, 1, 2, office="102"),
        ledger_row(3, 1, 3, day=None),
    ]
    existing_rows.append(ledger_row(4, 1, 4, day=MAY_14))
    files = [
        inbox_file(1, "FT0105D1.101", build_statement(record(10))),
        inbox_file(2, "FT0105D2.101", build_statement(record(20))),
        inbox_file(3, "FT0105D1.401", build_statement(record(30))),
        inbox_file(4, "FT0105E1.101", build_statement()),
    ]

    def merge():
        MergedLedger(config, out).merge(
            create_df(spark, "statement_files", files), YEAR
        )

    def read_stored_rows():
        return collect_sorted_rows(
            MergedLedger(config, out).table.read(), "amount", "action"
        )

    MergedLedger(config, out).start_from(
        create_df(spark, "ledger_records", existing_rows)
    )
    with stop_before_commit("merged_ledger"):
        merge()
    assert read_stored_rows() == [(1, "kept"), (2, "kept"), (3, "kept"), (4, "kept")]
    for _ in range(2):
        merge()
        assert read_stored_rows() == [
            (2, "kept"),
            (3, "kept"),
            (20, "replaced"),
            (30, "inserted"),
        ]


def test_rerunning_compaction_overwrites_both_tables(spark, config, out):
    compact_ledger(
        create_df(
            spark, "ledger_records", [ledger_row(1, 1, 5), ledger_row(1, 2, None)]
        ),
        config,
        out,
    )
    summary_df = compact_ledger(
        create_df(
            spark, "ledger_records", [ledger_row(2, 1, 7, day=date(YEAR, 6, 1))] * 3
        ),
        config,
        out,
    )
    assert collect_sorted_rows(summary_df) == [
        ("101", "kept", 1, 7),
        ("101", "replay", 2, 14),
    ]
    assert collect_sorted_rows(
        StoredTable(spark, f"{out}/clean_ledger").read(), "statement_id", "district"
    ) == [(2, 83)]
