"""Reference results computed without Spark, using DuckDB or, for ZIP archives, plain Python."""

import io
import re
import zipfile
from collections import namedtuple
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa

from levybook.plans.sql import with_shared_ctes
from levybook.sources.tables import SCHEMAS

Archive = namedtuple("Archive", "archive_id bank_date status entries members")
Member = namedtuple("Member", "entry_no name office district status amounts")


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_ctes(query)).to_pylist()
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables are equal ignoring row order, with a tolerance for floating-point columns only."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        if pa.types.is_floating(field.type):
            assert (
                actual[field.name].is_null().equals(expected[field.name].is_null())
            ), field.name
            np.testing.assert_allclose(
                actual[field.name], expected[field.name], rtol=1e-8, atol=1e-9
            )
        else:
            assert actual[field.name].equals(expected[field.name]), field.name


def units(minor_units) -> int:
    return round(Fraction(minor_units) / 100)


def _read_entry(
    zip_file: zipfile.ZipFile, info: zipfile.ZipInfo
) -> tuple[str, list[int] | None]:
    try:
        data = zip_file.read(info)
    except zipfile.BadZipFile:
        return "corrupt", None
    count = int.from_bytes(data[4:8], "little")
    record_length = int.from_bytes(data[10:12], "little")
    if 0 < len(data) < 12 or (
        count
        and (record_length < 79 or 289 + (count - 1) * record_length + 16 > len(data))
    ):
        return "short", None
    amount_fields = [
        data[289 + n * record_length : 305 + n * record_length] for n in range(count)
    ]
    if not all(re.fullmatch(rb" *[+-]?[0-9]+ *", field) for field in amount_fields):
        return "bad_amount", None
    return "sound", [int(field) for field in amount_fields]


def archives(data_dir: str) -> list[Archive]:
    district_by_office = dict(select(data_dir, "SELECT office, district FROM offices"))
    parsed_archives = []
    for archive_id, bank_date, content in select(
        data_dir, "SELECT archive_id, bank_date, content FROM contribution_archives"
    ):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            parsed_archives.append(Archive(archive_id, bank_date, "not_zip", None, []))
            continue
        zip_file = zipfile.ZipFile(io.BytesIO(content))
        members = [
            Member(
                entry_no,
                info.filename,
                office,
                district_by_office[office],
                *_read_entry(zip_file, info),
            )
            for entry_no, info in enumerate(zip_file.infolist(), start=1)
            if (office := info.filename[-3:]) in district_by_office
        ]
        status = (
            "accepted"
            if all(member.status == "sound" for member in members)
            else "damaged"
        )
        parsed_archives.append(
            Archive(archive_id, bank_date, status, len(zip_file.infolist()), members)
        )
    return parsed_archives


def get_accepted_members(data_dir: str) -> list[tuple[Archive, Member]]:
    return [
        (archive, member)
        for archive in archives(data_dir)
        if archive.status == "accepted"
        for member in archive.members
    ]


def sum_contributions_by_date(data_dir: str) -> dict:
    totals = {
        archive.bank_date: 0
        for archive in archives(data_dir)
        if archive.status == "accepted"
    }
    for archive, member in get_accepted_members(data_dir):
        totals[archive.bank_date] += sum(member.amounts)
    return totals
