"""Tests for the contribution queries, checked against a pure-Python reference parser for the same archives."""

import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from levybook.plans import contributions, daily, live
from levybook.sinks import quarantine
from levybook.sources import archives, unzip
from tests import builders, expected
from tests.builders import MAY_13, collect_sorted_rows


def read_quarantined(spark, output_dir):
    return collect_sorted_rows(
        quarantine.table(spark, output_dir, quarantine.ARCHIVES).read(),
        "archive_id",
        "reason",
    )


def refused(data_dir):
    return sorted(
        (archive.archive_id, archive.status)
        for archive in expected.archives(data_dir)
        if archive.status != "accepted"
    )


def expected_payments(data_dir):
    return sorted(
        (
            archive.archive_id,
            member.entry_no,
            record_no,
            archive.bank_date,
            member.office,
            member.district,
            amount,
        )
        for archive, member in expected.get_accepted_members(data_dir)
        for record_no, amount in enumerate(member.amounts, start=1)
    )


def test_daily_total_includes_only_configured_offices(spark, config):
    entries = {
        "a.101": [10000, 2550],
        "sub/b.301": [-500, 200],
        "c.102": [],
        "d.999": [777],
    }
    content = builders.build_archive(
        *[(name, builders.contributions(*amounts)) for name, amounts in entries.items()]
    )
    archives_df = builders.create_df(
        spark, "contribution_archives", [builders.inbox_archive(1, content)]
    )
    triaged_df = archives.triage(archives_df, config.districts_by_office)
    assert collect_sorted_rows(archives.compute_daily_total(triaged_df)) == [
        (MAY_13, 1, 1, 12250, 122)
    ]


def test_unpack_keeps_rows_aligned_when_splitting_batches():
    sizes = [300_000, 300_000, 1, 2]
    zips = [
        builders.build_archive(("a.101", builders.contributions(*[7] * size)))
        for size in sizes
    ]
    batches = list(
        unzip.unpack_batches(
            iter([pa.record_batch({"size": sizes, "content": zips})]), {"101"}, True
        )
    )
    record_counts = Counter()
    for row in pa.Table.from_batches(batches).to_pylist():
        record_counts[row["size"]] += (
            len(row["chunk"]["amounts"]) if row["chunk"] else 0
        )
    assert len(batches) == 2
    assert record_counts == {300_000: 600_000, 1: 1, 2: 2}


@pytest.mark.parametrize(
    "amount, totals",
    [(7, ("sound", 5_000_000, 35_000_000)), (b"", ("bad_amount", None, None))],
)
def test_large_entry_is_validated_in_bounded_memory(amount, totals):
    payload = builders.contributions(amount, count=5_000_000)
    input_batch = pa.record_batch(
        {
            "id": [1],
            "content": [
                builders.build_archive(("a.101", payload + payload[-80:] * 4_999_999))
            ],
        }
    )
    tracemalloc.start()
    (batch,) = unzip.unpack_batches(iter([input_batch]), {"101"})
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [tuple(member.values())[2:] for member in batch["members"][0].as_py()] == [
        totals
    ]
    assert peak_bytes < 20_000_000 and batch.nbytes < 1000


def test_member_scan(spark, data_dir):
    expected_rows = [
        (archive.archive_id, member.entry_no, member.name, member.office, member.status)
        + (
            (None, None)
            if member.amounts is None
            else (len(member.amounts), sum(member.amounts))
        )
        for archive in expected.archives(data_dir)
        for member in archive.members
    ]
    assert collect_sorted_rows(
        contributions.archive_member_scan(spark, data_dir)
    ) == sorted(expected_rows)


def test_triage(spark, data_dir, out):
    def count_entries(archive):
        corrupt_count = sum(member.status != "sound" for member in archive.members)
        return (
            (None,) * 3
            if archive.entries is None
            else (archive.entries, len(archive.members), corrupt_count)
        )

    expected_rows = [
        (archive.archive_id, archive.bank_date, archive.status, *count_entries(archive))
        for archive in expected.archives(data_dir)
    ]
    assert collect_sorted_rows(
        contributions.archive_triage(spark, data_dir, out=out)
    ) == sorted(expected_rows)
    assert read_quarantined(spark, out) == refused(data_dir)


def test_payment_scan_matches_reference_and_load_is_idempotent(spark, data_dir, out):
    assert collect_sorted_rows(
        contributions.contribution_scan(spark, data_dir)
    ) == expected_payments(data_dir)
    contributions.contribution_record_load(spark, data_dir, out=out)
    assert collect_sorted_rows(
        contributions.contribution_record_load(spark, data_dir, out=out)
    ) == expected_payments(data_dir)
    assert read_quarantined(spark, out) == refused(data_dir)


def test_daily_total_distinguishes_zero_from_null(spark, data_dir):
    all_archives = expected.archives(data_dir)
    accepted_counts = Counter(
        archive.bank_date for archive in all_archives if archive.status == "accepted"
    )
    totals = expected.sum_contributions_by_date(data_dir)
    expected_rows = [
        (
            day,
            count,
            accepted_counts[day],
            totals.get(day),
            expected.units(totals[day]) if day in totals else None,
        )
        for day, count in Counter(archive.bank_date for archive in all_archives).items()
    ]
    assert collect_sorted_rows(
        daily.contribution_daily_total(spark, data_dir)
    ) == sorted(expected_rows)


def test_streaming_totals(spark, data_dir, out):
    amounts_by_key = defaultdict(list)
    for archive, member in expected.get_accepted_members(data_dir):
        amounts_by_key[archive.bank_date, member.district].append(member.amounts)
    expected_rows = [
        (*key, len(entries), sum(map(len, entries)), sum(map(sum, entries)))
        for key, entries in amounts_by_key.items()
    ]
    assert collect_sorted_rows(
        live.stream_contribution_total(spark, data_dir, out=out)
    ) == sorted(expected_rows)
    assert read_quarantined(spark, f"{out}/contribution-totals") == refused(data_dir)


def test_contribution_to_tax_ratio(spark, data_dir):
    ((chapter,),) = expected.select(data_dir, "SELECT mode(chapter) FROM loaded")
    query = f"""SELECT date_trunc('month', bank_date)::DATE, district, sum(amount)::BIGINT
        FROM loaded WHERE budget = 0 AND chapter = '{chapter}' GROUP BY ALL"""
    tax_totals = {
        (month, district): amount
        for month, district, amount in expected.select(data_dir, query)
    }
    payment_totals = Counter()
    for *_, day, _, district, amount in expected_payments(data_dir):
        payment_totals[day.replace(day=1), district] += amount

    rows = collect_sorted_rows(
        contributions.contribution_to_tax_ratio(spark, data_dir, chapter=chapter)
    )
    assert [row[:4] for row in rows] == [
        (*key, payment_totals.get(key), tax_totals.get(key))
        for key in sorted({*payment_totals, *tax_totals})
    ]
    assert [row[4] for row in rows] == pytest.approx(
        [
            paid / tax if paid is not None and tax else None
            for _, _, paid, tax, _ in rows
        ]
    )
