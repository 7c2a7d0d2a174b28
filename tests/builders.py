"""Builders for synthetic test statements, archives and tables."""

import io
import struct
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from levybook.sources.tables import SCHEMAS

YEAR = 2024
MAY_13 = date(YEAR, 5, 13)
MAY_14 = date(YEAR, 5, 14)
DEFAULT_RECEIVED_AT = datetime(YEAR, 5, 13, 19)
FIELDS = (
    ("ACCOUNT", 11),
    ("SECTION", 1),
    ("FUND", 3),
    ("CODE", 8),
    ("AMOUNT", 17),
    ("NOTE", 15),
)


def clause(
    budget,
    chapter,
    section=None,
    paragraph=None,
    article=None,
    district=None,
    coef=None,
) -> tuple:
    return (
        budget,
        chapter,
        section,
        paragraph,
        article,
        district,
        coef and Decimal(coef),
    )


CONFIGURATION = {
    "offices": [
        ("101", 83, False),
        ("102", 87, None),
        ("301", 18, True),
        ("401", 55, False),
    ],
    "tax_rules": [
        (1, "L01", [clause(0, "1101", "1", "01")]),
        (
            2,
            "L02",
            [clause(0, "1102", "3", coef="0.9"), clause(0, "1102", "1", "04", "01")],
        ),
        (3, "L03", [clause(0, "1102", "3", "04", coef="0.9")]),
        (
            4,
            "L04",
            [clause(0, "1103", "3", coef="0.25"), clause(0, "1103", None, "02")],
        ),
        (5, "L05", [clause(0, "1103", "3", coef="0.75")]),
        (
            6,
            "L06",
            [
                clause(1, "1104", "1", "01", district=18),
                clause(1, "1104", "4", "01", district=83),
            ],
        ),
        (7, "L07", [clause(1, "1105"), clause(1, "1105", None, "03", coef="-0.334")]),
        (8, "F01", [clause(0, "1103", "3", coef="0.6")]),
        (9, "X99", [clause(1, "1106")]),
    ],
    "report_layout": [
        ("L01", "main", "Sales tax", 10),
        ("L02", "main", "Profit tax", 20),
        ("L03", "main", "of which advances", 30),
        ("L04", "main", "Income tax, state", 40),
        ("L05", "main", "Income tax, local", 50),
        ("L06", "main", "Buildings", 60),
        ("L07", "main", "Land", 70),
        ("L08", "main", "Line without rules", 80),
        ("F01", "footer", "Income tax, 60%", 10),
    ],
    "report_subtotals": [
        ("state", "STATE", [10, 20, 40]),
        ("property", "PROPERTY", [60, 70]),
        ("town", "LOCAL", [50, 60, 70, 80]),
    ],
    "subtotal_placements": [(1, "state", 3), (2, "property", 4), (3, "town", 7)],
    "report_styles": [
        (1, "single", [1]),
        (2, "double", [3, 9]),
        (3, "emphasis", [5]),
        (4, "italic", [1]),
    ],
}


def _pad_amount(amount: int | bytes, width: int) -> bytes:
    return (amount if isinstance(amount, bytes) else str(amount).encode()).rjust(width)


def record(
    amount: int | bytes,
    code: str = "11010100",
    section: str = "1",
    deleted: bool = False,
) -> bytes:
    """Encode a statement record up to its last parsed field. The unused fields in between hold invalid UTF-8."""
    deletion_flag = b"*" if deleted else b" "
    return (
        deletion_flag
        + b"\xe0" * 11
        + section.encode("latin-1")
        + b"\xff" * 3
        + code.encode("latin-1")
        + _pad_amount(amount, 17)
    )


def build_statement(
    *records: bytes,
    count: int | None = None,
    record_length: int = 56,
    fields: Sequence[tuple[str, int]] = FIELDS,
) -> bytes:
    descriptors = b"".join(
        struct.pack("<11sc4xB15x", name.encode("latin-1"), b"C", width)
        for name, width in fields
    )
    header_values = (
        len(records) if count is None else count,
        33 + len(descriptors),
        record_length,
    )
    body = b"".join(raw_record.ljust(record_length) for raw_record in records)
    return (
        struct.pack("<4xIHH20x", *header_values) + descriptors + b"\r" + body + b"\x1a"
    )


def contributions(
    *amounts: int | bytes, count: int | None = None, record_length: int = 80
) -> bytes:
    """Encode contribution amounts as the content of an archive entry."""
    header = struct.pack(
        "<4xIHH", len(amounts) if count is None else count, 225, record_length
    ).ljust(226)
    return header + b"".join(
        (b" " * 63 + _pad_amount(amount, 16)).ljust(record_length) for amount in amounts
    )


def build_archive(
    *entries: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as zip_file:
        for name, content in entries:
            zip_file.writestr(name, content)
    return buffer.getvalue()


def inbox_file(
    file_id: int,
    name: str,
    content: bytes,
    folder: str = "desk",
    at: datetime = DEFAULT_RECEIVED_AT,
) -> tuple:
    return file_id, folder, name, at, content


def inbox_archive(archive_id: int, content: bytes, day: date = MAY_13) -> tuple:
    return archive_id, f"desk-{archive_id}", day, DEFAULT_RECEIVED_AT, content


def ledger_row(
    statement_id,
    record_no,
    amount,
    *,
    day=MAY_13,
    office="101",
    budget=0,
    section="1",
    code="11010100",
    at=DEFAULT_RECEIVED_AT,
) -> tuple:
    return statement_id, record_no, day, office, budget, section, code, amount, at


def drop(root: Path, files: dict[str, bytes]) -> str:
    """Write each file to its relative path under ``root``."""
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    return str(root)


def build_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table as Parquet. Omitted tables default to :data:`CONFIGURATION` or are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, {**CONFIGURATION, **tables}.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    selected_columns = list(columns) or df.columns
    return [
        tuple(row)
        for row in df.select(selected_columns).orderBy(selected_columns).collect()
    ]
