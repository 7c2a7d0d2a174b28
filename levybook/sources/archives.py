"""Contribution archives: daily ZIP files with one dBASE entry of social contributions per office.

Each archive is validated in the task that reads it, so loading is all-or-nothing and needs no shuffle.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.functions.money import array_sum, to_bigint_checked, to_units
from levybook.operators.ledger import with_district
from levybook.sources import unzip
from levybook.sources.folders import with_content
from levybook.sources.statements import ACCEPTED, is_accepted

REJECTION_COLUMNS = ("archive_id", "folder", "bank_date", "received_at")


def triage(
    archives_df: DataFrame,
    office_codes: Collection[str],
    *,
    with_payments: bool = False,
) -> DataFrame:
    """Accept or reject each archive by validating its entries for configured offices. Malformed content never raises.

    Replaces ``content`` with ``members``, the status and totals of those entries. The unrounded ``amount`` is set
    only for accepted archives. ``with_payments`` adds rows with a null status for :func:`extract_payments` to read.
    """
    archives_df = with_content(archives_df)
    schema = f"{archives_df.drop('content').schema.toNullable().toDDL()}, {unzip.UNPACKED_COLUMNS}"
    unpacked_df = archives_df.mapInArrow(
        partial(unzip.unpack_batches, offices=office_codes, payments=with_payments),
        schema,
    )

    is_zip = F.col("entries").isNotNull()
    damaged_count = F.size(
        F.filter("members", lambda member: member["status"] != unzip.STATUS_VALID)
    )
    status = (
        F.when(~is_zip, "not_zip")
        .when(damaged_count > 0, "damaged")
        .when(F.col("bank_date").isNull(), "bad_date")
        .otherwise(ACCEPTED)
    )
    return unpacked_df.withColumn(
        "status", F.when(F.col("members").isNotNull(), status)
    ).withColumns(
        {
            "counted": F.when(is_zip, F.size("members")),
            "damaged": F.when(is_zip, damaged_count),
            "amount": F.when(is_accepted(), array_sum(F.col("members")["amount"])),
        }
    )


def refusals(triaged_df: DataFrame) -> DataFrame:
    """Return the rejected archives with their rejection reasons."""
    return triaged_df.filter(~is_accepted()).select(
        *REJECTION_COLUMNS, F.col("status").alias("reason")
    )


def _with_office(entries_df: DataFrame, offices: DataFrame) -> DataFrame:
    return with_district(
        entries_df.withColumn("office", F.right("entry_name", F.lit(3))), offices
    )


def members(triaged_df: DataFrame, offices: DataFrame) -> DataFrame:
    """Return one row per archive entry of a configured office, with its status and, if valid, its unrounded totals."""
    return _with_office(
        triaged_df.select("archive_id", "bank_date", F.inline_outer("members")), offices
    )


def extract_payments(triaged_df: DataFrame, offices: DataFrame) -> DataFrame:
    """Return one row per payment in each accepted archive. Requires :func:`triage` with ``with_payments=True``."""
    chunks_df = triaged_df.dropna(subset=["chunk", "bank_date"]).select(
        "archive_id", "bank_date", "chunk.*"
    )
    exploded_df = _with_office(chunks_df, offices).select(
        "*", F.posexplode("amounts").alias("position", "amount")
    )
    record_no = (F.col("before") + F.col("position") + 1).alias("record_no")
    return exploded_df.select(
        "archive_id", "entry_no", record_no, "bank_date", "office", "district", "amount"
    )


def compute_daily_total(triaged_df: DataFrame) -> DataFrame:
    """Sum contributions by date. The total is null, not 0, for a date with no accepted archive."""
    return triaged_df.groupBy("bank_date").agg(
        F.count("*").alias("archives"),
        F.count_if(is_accepted()).alias("accepted"),
        to_bigint_checked(F.sum("amount")).alias("amount"),
        to_units(F.sum("amount")).alias("units"),
    )
