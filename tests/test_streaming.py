"""Tests that streaming jobs match the batch result despite out-of-order rows, mid-batch failures and restarts."""

import os
from datetime import timedelta
from unittest import mock

import pyarrow.parquet as pq
import pytest

from levybook import cli
from levybook.plans import live
from levybook.plans.sql import get_query_sql
from levybook.streaming import inbox, ledger
from tests import builders
from tests.builders import (
    MAY_13,
    MAY_14,
    YEAR,
    build_arrow_table,
    inbox_file,
    ledger_row,
    record,
    collect_sorted_rows,
    build_statement,
)
from tests.expected import assert_same_rows, run_sql, select
from tests.faults import stop_before_commit

# Maps each query name to its job factory and the table that the job commits last.
JOBS = {
    "stream_statement_ingest": (
        lambda *args: inbox.StatementIngest(*args, YEAR),
        "ledger",
    ),
    "stream_daily_report": (
        lambda *args: inbox.LiveReport(*args, YEAR),
        "daily_reports",
    ),
    "stream_latest_statements": (
        lambda *args: inbox.LatestStatements(*args, YEAR),
        "statement_versions",
    ),
    "stream_budget_pairing": (
        lambda *args: inbox.BudgetPairing(*args, YEAR),
        "budget_pairing",
    ),
    "stream_line_totals": (ledger.LiveLineTotals, "counted_records"),
    "stream_arrival_windows": (ledger.ArrivalWindows, "arrival_windows"),
    "stream_unmatched_code_alerts": (ledger.UnmatchedCodeAlerts, "unmatched_codes"),
}


@pytest.fixture
def watched(tmp_path):
    (tmp_path / "watched").mkdir()
    return tmp_path / "watched"


def test_line_totals_deduplicate_records_across_batches(spark, config, watched, out):
    records = build_arrow_table(
        "ledger_records", [ledger_row(1, record_no, 1) for record_no in range(-70, 130)]
    )
    for name in ("first", "again"):
        pq.write_table(records, watched / f"{name}.parquet")
    folder_args = ["--folder", str(watched), "--config", config.folder, "--out", out]
    assert (
        cli.main(["watch", "line-totals", *folder_args, "--once", "--batch-bytes=1"])
        == 0
    )
    assert ledger.LiveLineTotals(config, out).totals.has_batch(1)
    assert collect_sorted_rows(ledger.LiveLineTotals(config, out).result()) == [
        (MAY_13, "L01", 83, 200)
    ]


def test_interrupted_replay_resumes_without_duplicates(spark, awkward_dir, out):
    with stop_before_commit("arrival_windows", after=2):
        live.stream_arrival_windows(spark, awkward_dir, out=out)
    result_df = live.stream_arrival_windows(spark, awkward_dir, out=out)
    assert_same_rows(
        result_df.toArrow(),
        run_sql(awkward_dir, get_query_sql("stream_arrival_windows")),
    )


def test_live_report_rewrites_only_affected_dates_and_rounds_after_aggregation(
    spark, config, watched, out
):
    job = inbox.LiveReport(config, out, YEAR)

    def ingest_batch(batch_id, *file_names):
        files = [
            inbox_file(10 * batch_id + i, name, build_statement(record(250)))
            for i, name in enumerate(file_names)
        ]
        pq.write_table(
            build_arrow_table("statement_files", files), watched / f"{batch_id}.parquet"
        )
        job.work_off(str(watched))
        return job.reports.read({MAY_14}).inputFiles()

    assert (
        ingest_batch(1, "FT0105D1.101", "FT0105E1.101")
        == ingest_batch(2, "FT0105D2.101")
        == ingest_batch(3, "notes.txt")
    )
    assert collect_sorted_rows(
        job.result().filter("row_no = 1"), "bank_date", "d83"
    ) == [(MAY_13, 5), (MAY_14, 2)]


def test_archives_are_processed_exactly_once_after_mid_batch_failure(
    spark, config, watched, out
):
    def ingest_archives(archive_id, amount):
        contents = [
            builders.build_archive(("a.101", builders.contributions(amount))),
            b"made-up junk",
        ]
        rows = map(builders.inbox_archive, (archive_id, -archive_id), contents)
        pq.write_table(
            build_arrow_table("contribution_archives", rows),
            watched / f"{archive_id}.parquet",
        )
        inbox.ContributionTotals(config, out).work_off(str(watched))

    ingest_archives(1, 100)
    with stop_before_commit("contribution_totals"):
        ingest_archives(2, 20)
    job = inbox.ContributionTotals(config, out)
    job.work_off(str(watched))
    assert collect_sorted_rows(job.result()) == [(MAY_13, 83, 2, 2, 120)]
    assert collect_sorted_rows(job.refused.read(), "archive_id") == [(-2,), (-1,)]


def test_batch_reads_only_affected_partitions_and_stores_only_new_records(
    spark, config, out
):
    job = ledger.LiveLineTotals(config, out)

    def store_batch(batch_id, *rows):
        job.store(
            job.transform(builders.create_df(spark, "ledger_records", rows)), batch_id
        )

    store_batch(
        0,
        ledger_row(1, 1, 5),
        ledger_row(2, 1, 7, at=builders.DEFAULT_RECEIVED_AT + timedelta(days=1)),
    )
    with mock.patch.object(job.counted, "read", wraps=job.counted.read) as read_spy:
        store_batch(1, ledger_row(1, 1, 5), ledger_row(1, 2, 30))
    assert read_spy.call_args_list == [mock.call({MAY_13})]
    assert collect_sorted_rows(job.counted.read(), "statement_id", "bits") == [
        (1, 0b10),
        (1, 0b100),
        (2, 0b10),
    ]
    assert collect_sorted_rows(job.result(), "value") == [(42,)]


def test_multi_file_table_is_streamed_in_place_regardless_of_file_age(
    spark, tmp_path, out
):
    data_dir = builders.write_tables(tmp_path / "data")
    table_path = tmp_path / "data" / "ledger_records.parquet"
    table_path.unlink()
    table_path.mkdir()
    for file_no in range(3):
        pq.write_table(
            build_arrow_table("ledger_records", [ledger_row(file_no, 1, 10**file_no)]),
            table_path / f"{file_no}.parquet",
        )
    os.utime(table_path / "2.parquet", (0, 0))
    assert collect_sorted_rows(
        live.stream_arrival_windows(spark, data_dir, out=out), "records", "amount"
    ) == [(3, 111)]
    assert not os.path.exists(f"{out}/arrivals/replay")
