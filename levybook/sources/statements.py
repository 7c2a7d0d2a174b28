"""Select treasury statements by file name, validate their content and decode them into records.

Every step processes one file per row, in the JVM and without a shuffle. Each file is therefore loaded
completely or not at all, and its bytes never cross the network.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.functions import codes
from levybook.functions.binary import (
    byte_slice,
    is_amount,
    decode_latin1,
    strided_slices,
    to_amount,
)
from levybook.functions.money import array_sum
from levybook.runtime import broadcast_if_small
from levybook.sources import dbase
from levybook.sources.folders import with_content

# Offset and width of the fields of a statement record. The bytes between and after them are unused.
DELETION_FLAG = (0, 1)
SECTION = (12, 1)
CODE = (16, 8)
AMOUNT = (24, 17)
USED_RECORD_BYTES = sum(AMOUNT)
DELETED_FLAG = b"*"

ACCEPTED = "accepted"
_CORRUPT_STATUSES = ("truncated", "bad_amount")
LEDGER_COLUMNS = (
    "file_id",
    "record_no",
    "bank_date",
    "office",
    "district",
    "budget",
    "section",
    "chapter",
    "paragraph",
    "article",
    "amount",
    "deleted",
)
REFUSAL_COLUMNS = (
    "file_id",
    "folder",
    "file_name",
    "received_at",
    "office",
    "bank_date",
)


def is_accepted() -> Column:
    return F.col("status") == ACCEPTED


def _has_valid_amount(raw: Column) -> Column:
    return is_amount(byte_slice(raw, *AMOUNT))


def parse_file_names(files_df: DataFrame, offices: DataFrame, year: int) -> DataFrame:
    """Add the parsed file name fields, the office's ``district`` and ``consolidated`` flag, and ``selected``.

    For a consolidated office, state files of any scope and consolidated local files are selected.
    For every other office, including unknown ones, territorial files are selected.
    """
    parsed_df = files_df.withColumns(codes.parse_file_name(F.col("file_name"), year))
    budget, scope = F.col("budget"), F.col("scope")
    in_scope = F.when(
        F.col("consolidated"),
        (budget == codes.STATE_BUDGET)
        | ((budget == codes.LOCAL_BUDGET) & (scope == codes.CONSOLIDATED_SCOPE)),
    ).otherwise(scope == codes.TERRITORIAL_SCOPE)
    is_selected = F.col("kind").eqNullSafe(codes.STATEMENT_KIND) & in_scope
    return parsed_df.join(broadcast_if_small(offices), "office", "left").withColumn(
        "selected", is_selected
    )


def select_statements(files_df: DataFrame, offices: DataFrame, year: int) -> DataFrame:
    """Return the files to include in the report, with the columns from :func:`parse_file_names`."""
    return parse_file_names(files_df, offices, year).filter("selected").drop("selected")


def triage(parsed_df: DataFrame) -> DataFrame:
    """Validate files from :func:`parse_file_names` and accept or reject each. Never fails on malformed content.

    ``content`` is replaced by ``raw_records``, the used bytes of each complete record up to the header's count.
    ``status`` names the first failed check; ``records`` and the exact ``amount`` are set only for accepted files.
    """
    header_length = F.col("header_length")
    record_length = F.col("record_length")
    has_valid_header = (
        (F.col("size_bytes") >= dbase.FIXED_HEADER_BYTES)
        & (header_length >= dbase.FIXED_HEADER_BYTES)
        & (record_length >= USED_RECORD_BYTES)
    )
    max_records = F.floor(
        F.try_divide(F.col("size_bytes") - header_length, record_length)
    )
    num_complete_records = F.when(
        has_valid_header, F.least("record_count", max_records)
    )
    raw_records = strided_slices(
        F.col("content"),
        header_length,
        num_complete_records,
        record_length,
        USED_RECORD_BYTES,
    )
    status = (
        F.when(F.col("district").isNull(), "unknown_office")
        .when(F.col("bank_date").isNull(), "bad_date")
        .when(~has_valid_header, "bad_header")
        .when(dbase.spare_bytes() < 0, "truncated")
        .when(~F.forall("raw_records", _has_valid_amount), "bad_amount")
        .otherwise(ACCEPTED)
    )
    sliced_df = (
        dbase.with_header(with_content(parsed_df))
        .withColumn("raw_records", raw_records)
        .drop("content")
    )
    # The explode blocks predicate pushdown, so filtering on status does not slice the records twice.
    validated_df = sliced_df.withColumn("status", F.explode(F.array(status)))
    amounts = F.transform(
        "raw_records", lambda raw: to_amount(byte_slice(raw, *AMOUNT))
    )
    return validated_df.withColumns(
        {
            "records": F.when(is_accepted(), F.col("record_count")),
            "amount": F.when(is_accepted(), array_sum(amounts)),
        }
    )


def refusals(validated_df: DataFrame) -> DataFrame:
    """Return the rejected files with their rejection reasons."""
    return validated_df.filter(~is_accepted()).select(
        *REFUSAL_COLUMNS, F.col("status").alias("reason")
    )


def with_record_fields(df: DataFrame) -> DataFrame:
    """Decode the record bytes in column ``raw`` into typed ledger columns."""
    raw = F.col("raw")
    fields = {
        "section": decode_latin1(byte_slice(raw, *SECTION)),
        "code": decode_latin1(byte_slice(raw, *CODE)),
        "amount": to_amount(byte_slice(raw, *AMOUNT)),
        "deleted": byte_slice(raw, *DELETION_FLAG) == DELETED_FLAG,
    }
    return (
        df.withColumns(fields)
        .withColumns(codes.parse_classification(F.col("code")))
        .drop("raw")
    )


def records(
    validated_df: DataFrame,
    columns: Sequence[str] = LEDGER_COLUMNS,
    statuses: Sequence[str] = (ACCEPTED,),
) -> DataFrame:
    """Explode files with one of ``statuses`` into one row per record, including records flagged as deleted."""
    selected_records = F.when(F.col("status").isin(*statuses), F.col("raw_records"))
    exploded_df = validated_df.select(
        "*", F.posexplode(selected_records).alias("position", "raw")
    )
    return (
        with_record_fields(exploded_df)
        .withColumn("record_no", F.col("position") + 1)
        .select(*columns)
    )


def salvage_records(validated_df: DataFrame) -> DataFrame:
    """Return the readable records from files rejected for truncation or invalid amounts."""
    return records(
        validated_df.withColumn(
            "raw_records", F.filter("raw_records", _has_valid_amount)
        ),
        statuses=_CORRUPT_STATUSES,
    )


def find_bad_records(validated_df: DataFrame) -> DataFrame:
    """Locate the errors in corrupt files: each unparseable amount, and the record at which a file is truncated."""

    def build_error(index: Column, reason: Column, raw_hex: Column) -> Column:
        return F.struct(
            index.alias("position"), reason.alias("reason"), raw_hex.alias("raw_hex")
        )

    def check_amount(raw: Column, index: Column) -> Column:
        amount_bytes = byte_slice(raw, *AMOUNT)
        reason = F.when(amount_bytes == b" " * AMOUNT[1], "blank").otherwise(
            "not_integer"
        )
        return F.when(
            ~is_amount(amount_bytes), build_error(index, reason, F.hex(amount_bytes))
        )

    num_complete_records = F.size("raw_records")
    truncation_error = F.when(
        num_complete_records < F.col("record_count"),
        build_error(num_complete_records, F.lit("cut"), F.lit(None).cast("string")),
    )
    errors = F.array_compact(
        F.array_append(F.transform("raw_records", check_amount), truncation_error)
    )
    return (
        validated_df.filter(F.col("status").isin(*_CORRUPT_STATUSES))
        .select("file_id", "header_length", "record_length", F.inline(errors))
        .select(
            "file_id",
            (F.col("position") + 1).alias("record_no"),
            (F.col("header_length") + F.col("position") * F.col("record_length")).alias(
                "byte_offset"
            ),
            "reason",
            "raw_hex",
        )
    )
