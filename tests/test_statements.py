"""Tests for statement selection, validation and decoding. The corrupt files are synthetic."""

from levybook.jobs import intake
from levybook.jobs.loading import StatementLoad
from levybook.sinks import quarantine
from levybook.sources import statements
from tests.builders import (
    MAY_13,
    MAY_14,
    YEAR,
    create_df,
    inbox_file,
    record,
    collect_sorted_rows,
    build_statement,
)


def inbox(spark, *files):
    return create_df(
        spark,
        "statement_files",
        [inbox_file(file_id, *file) for file_id, file in enumerate(files)],
    )


def test_file_selection_depends_on_office(spark, config):
    selected = [
        "FT0105D1.101",
        "FT110CV1.101",
        "FT2105D1.101",
        "FT0102V1.101",
        "FT0105D1.999",
    ]
    selected += ["FT0005D1.301", "FT0105D1.301", "FT1005D1.301"]
    skipped = [
        "FT1005D1.101",
        "FT0115D1.101",
        "FT1105D1.301",
        "FT2005D1.301",
        "ev.83",
        "a.b",
    ]
    parsed_df = statements.parse_file_names(
        inbox(spark, *[(name, b"") for name in selected + skipped]),
        config.offices,
        YEAR,
    )
    assert dict(collect_sorted_rows(parsed_df, "file_name", "selected")) == {
        name: name in selected for name in selected + skipped
    }


def test_decodes_raw_bytes_at_documented_offsets(spark, config):
    header = (
        b"\x03\x18\x05\x0d" + b"\x02\0\0\0" + b"\x21\0" + b"\x38\0" + b"\0" * 20 + b"\r"
    )
    body = b" aaaaaaaaaaa2bbb19050300           -12345ccccccccccccccc"
    body += b"*aaaaaaaaaaa1bbb0101000100000000000000007ccccccccccccccc"
    triaged_df = intake.triage_inbox(
        inbox(spark, ("FT1105D1.102", header + body)), config, YEAR
    )
    assert collect_sorted_rows(statements.records(triaged_df)) == [
        (0, 1, MAY_13, "102", 87, 1, "2", "1905", "03", "00", -12345, False),
        (0, 2, MAY_13, "102", 87, 1, "1", "0101", "00", "01", 7, True),
    ]


def test_rejected_files_are_quarantined_once_with_first_error(spark, config, out):
    malformed_content = build_statement(record(1), record(b"1.5"))
    files_by_reason = {
        "unknown_office": ("FT0102V1.999", b""),
        "bad_date": ("FT0102V1.101", b""),
        "bad_header": ("FT0105D1.101", b""),
        "truncated": ("FT0105D2.101", malformed_content[:-5]),
        "bad_amount": ("FT0105D3.101", malformed_content),
    }
    for _ in range(2):
        intake.validate_statements(
            inbox(
                spark, *files_by_reason.values(), ("FT0105D4.101", build_statement())
            ),
            config,
            YEAR,
            out,
        )
    quarantined_df = quarantine.table(spark, out, quarantine.STATEMENTS).read()
    assert collect_sorted_rows(quarantined_df, "reason", "file_name") == sorted(
        (reason, name) for reason, (name, _) in files_by_reason.items()
    )


def test_decodes_file_with_more_than_65535_records(spark, config):
    amounts = range(70_000)
    triaged_df = intake.triage_inbox(
        inbox(spark, ("FT0105D1.101", build_statement(*map(record, amounts)))),
        config,
        YEAR,
    )
    assert collect_sorted_rows(triaged_df, "records", "amount") == [
        (len(amounts), sum(amounts))
    ]
    assert statements.records(triaged_df).filter(
        "amount + 1 = record_no"
    ).count() == len(amounts)


def test_triage_handles_sum_exceeding_64_bits(spark, config):
    overflow_content = build_statement(*[record(10**17 - 1)] * 100)
    triaged_df = intake.triage_inbox(
        inbox(spark, ("FT0105D1.101", overflow_content)), config, YEAR
    )
    assert collect_sorted_rows(triaged_df, "status", "records", "amount") == [
        ("accepted", 100, 10**19 - 100)
    ]


def test_incremental_load_appends_only_new_files(spark, config, out):
    first_file = inbox_file(1, "FT0105D1.101", build_statement(record(10), record(20)))
    late_file = inbox_file(2, "FT0105D1.102", build_statement(record(30)))
    next_day_file = inbox_file(3, "FT0105E1.102", build_statement(record(40)))
    for input_files in (
        [first_file],
        [first_file],
        [late_file, next_day_file],
        [first_file, late_file],
    ):
        ledger = StatementLoad(config, out, YEAR).run(
            create_df(spark, "statement_files", input_files)
        )
    assert collect_sorted_rows(ledger.read(), "file_id", "amount") == [
        (1, 10),
        (1, 20),
        (2, 30),
        (3, 40),
    ]
    assert ledger.partitions == {MAY_13, MAY_14}
