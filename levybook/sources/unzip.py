"""Decompress contribution ZIP archives, the only step of reading them that has no built-in Spark function.

A small archive can decompress to any size, so entries are read, validated and summed one block at a time.
"""

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator
from typing import IO

import numpy as np
import pyarrow as pa

from levybook.sources.dbase import HEADER_FIELDS, HEADER_FIELDS_END

STATUS_VALID = "sound"

# An entry's records start at this offset regardless of its header. Each record contains one amount.
RECORDS_OFFSET = 226
AMOUNT_OFFSET, AMOUNT_WIDTH = 63, 16

_READ_BUFFER_BYTES = 1 << 20
_AMOUNTS_PER_BATCH = 500_000
# Exceptions that the zipfile module raises for corrupt, encrypted or unsupported content.
_UNZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_VALID_LINES_PATTERN = re.compile(rb"(?: *+[+-]?[0-9]++ *+\n)*+")

_ENTRY_FIELDS = {"entry_no": pa.int32(), "entry_name": pa.string()}
_MEMBER_TYPE = pa.struct(
    {
        **_ENTRY_FIELDS,
        "status": pa.string(),
        "records": pa.int64(),
        "amount": pa.decimal128(38),
    }
)
_CHUNK_TYPE = pa.struct(
    {**_ENTRY_FIELDS, "before": pa.int32(), "amounts": pa.list_(pa.int64())}
)
_UNPACKED_SCHEMA = pa.schema(
    {"entries": pa.int32(), "members": pa.list_(_MEMBER_TYPE), "chunk": _CHUNK_TYPE}
)
UNPACKED_COLUMNS = """entries int,
    members array<struct<entry_no int, entry_name string, status string, records bigint, amount decimal(38,0)>>,
    chunk struct<entry_no int, entry_name string, before int, amounts array<bigint>>"""


class _InvalidEntryError(Exception):
    """Raised when an entry decompresses but its content is invalid. The argument is the entry's status."""


def _read_header_field(header: bytes, name: str) -> int:
    offset, width = HEADER_FIELDS[name]
    return int.from_bytes(header[offset : offset + width], "little")


def _parse_amounts(block: bytes, count: int, stride: int) -> list[int] | None:
    """Parse the first ``count`` amounts in a block, or return ``None`` if any of them is invalid."""
    lines = np.full((count, AMOUNT_WIDTH + 1), ord("\n"), np.uint8)
    lines[:, :-1] = np.ndarray(
        (count, AMOUNT_WIDTH), np.uint8, block, strides=(stride, 1)
    )
    text = lines.tobytes()
    return (
        list(map(int, text.split()))
        if text.count(b"\n") == count and _VALID_LINES_PATTERN.fullmatch(text)
        else None
    )


def _iter_amount_blocks(entry: IO[bytes]) -> Iterator[list[int]]:
    """Yield an entry's amounts block by block. Always reads to EOF, because the checksum is only verified there."""
    with entry:
        header = entry.read(RECORDS_OFFSET + AMOUNT_OFFSET)
        record_count = _read_header_field(header, "record_count")
        record_length = _read_header_field(header, "record_length")
        stride, remaining, is_valid = (
            max(record_length, AMOUNT_OFFSET + AMOUNT_WIDTH),
            record_count,
            True,
        )
        while block := entry.read(_READ_BUFFER_BYTES // stride * stride):
            records_in_block = min(remaining, (len(block) - AMOUNT_WIDTH) // stride + 1)
            remaining -= records_in_block
            if records_in_block and is_valid:
                amounts = _parse_amounts(block, records_in_block, stride)
                if is_valid := amounts is not None:
                    yield amounts
    if 0 < len(header) < HEADER_FIELDS_END or (
        record_count and (record_length < stride or remaining)
    ):
        raise _InvalidEntryError("short")
    if not is_valid:
        raise _InvalidEntryError("bad_amount")


def _summarize_entry(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> dict:
    record_count = total_amount = 0
    try:
        for amounts in _iter_amount_blocks(archive.open(info)):
            record_count, total_amount = record_count + len(
                amounts
            ), total_amount + sum(amounts)
    except _InvalidEntryError as exc:
        return {"status": str(exc)}
    except _UNZIP_ERRORS:
        return {"status": "corrupt"}
    return {"status": STATUS_VALID, "records": record_count, "amount": total_amount}


def _open(content: bytes) -> zipfile.ZipFile | None:
    """Open an archive, decoding entry names as UTF-8 with a fallback to CP437, the ZIP default."""
    for encoding in ("utf-8", "cp437"):
        try:
            return zipfile.ZipFile(io.BytesIO(content), metadata_encoding=encoding)
        except _UNZIP_ERRORS:
            continue
    return None


def _unpack_archive(
    content: bytes, offices: Collection[str], payments: bool
) -> Iterator[dict]:
    archive = _open(content)
    if archive is None:
        yield {"members": []}
        return
    office_entries = [
        ({"entry_no": entry_no, "entry_name": info.filename}, info)
        for entry_no, info in enumerate(archive.infolist(), start=1)
        if info.filename[-3:] in offices
    ]
    members = [
        entry | _summarize_entry(archive, info) for entry, info in office_entries
    ]
    yield {"entries": len(archive.infolist()), "members": members}
    # Payments need a second pass, because none may be emitted until the whole archive has been validated.
    if payments and all(member["status"] == STATUS_VALID for member in members):
        for entry, info in office_entries:
            chunk_offset = 0
            for amounts in _iter_amount_blocks(archive.open(info)):
                yield {"chunk": entry | {"before": chunk_offset, "amounts": amounts}}
                chunk_offset += len(amounts)


def unpack_batches(
    batches: Iterator[pa.RecordBatch], offices: Collection[str], payments: bool = False
) -> Iterator[pa.RecordBatch]:
    """Replace each archive's ``content`` with :data:`UNPACKED_COLUMNS`, yielding batches of bounded size.

    Each archive produces one row with ``entries`` and ``members``. If ``payments`` is set, a valid archive
    also produces rows that contain only a ``chunk`` of an entry's amounts.
    """
    for batch in batches:
        source_indices, rows, buffered_items = [], [], 0
        for source_index, content in enumerate(batch["content"]):
            for row in _unpack_archive(content.as_py(), offices, payments):
                source_indices.append(source_index)
                rows.append(row)
                buffered_items += len(
                    row["chunk"]["amounts"] if "chunk" in row else row["members"]
                )
                if buffered_items >= _AMOUNTS_PER_BATCH:
                    yield _build_output_batch(batch, source_indices, rows)
                    source_indices, rows, buffered_items = [], [], 0
        if rows:
            yield _build_output_batch(batch, source_indices, rows)


def _build_output_batch(
    batch: pa.RecordBatch, source_indices: list[int], rows: list[dict]
) -> pa.RecordBatch:
    passthrough = batch.drop_columns("content").take(source_indices)
    unpacked = pa.RecordBatch.from_pylist(rows, _UNPACKED_SCHEMA)
    return pa.record_batch(
        passthrough.columns + unpacked.columns,
        passthrough.schema.names + unpacked.schema.names,
    )
