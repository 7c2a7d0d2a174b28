"""Row validation, enrichment and the deduplication key for the stored ledger history."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.functions.codes import parse_classification
from levybook.functions.money import total
from levybook.runtime import broadcast_if_small

# Rows with the same key are duplicates of one record, written again by a replay.
RECORD_KEY = ("statement_id", "record_no")


def with_district(rows: DataFrame, offices: DataFrame, how: str = "inner") -> DataFrame:
    """Look up each row's district by office. A left join keeps unknown offices, with a null district."""
    return rows.join(
        broadcast_if_small(offices.select("office", "district")), "office", how
    )


def usable_rows(ledger: DataFrame, offices: DataFrame) -> DataFrame:
    """Keep rows with a date, an amount and a configured office, and add their district and classification."""
    complete_rows = ledger.filter(
        F.col("bank_date").isNotNull() & F.col("amount").isNotNull()
    )
    return with_district(complete_rows, offices).withColumns(
        parse_classification(F.col("code"))
    )


def union_ledgers(**ledgers: DataFrame) -> DataFrame:
    """Union the ledgers without deduplicating, setting ``source`` to each ledger's keyword argument name."""
    columns = (
        "bank_date",
        "office",
        "district",
        "budget",
        "section",
        "chapter",
        "paragraph",
        "article",
        "amount",
    )
    tagged_ledgers = [
        rows.select(F.lit(name).alias("source"), *RECORD_KEY, *columns)
        for name, rows in ledgers.items()
    ]
    return reduce(DataFrame.unionByName, tagged_ledgers)


def with_rejection_reason(ledger: DataFrame, offices: DataFrame) -> DataFrame:
    """Add ``district`` and the rejection ``reason``, which is null for usable rows."""
    reason = (
        F.when(F.col("bank_date").isNull(), "no_date")
        .when(F.col("district").isNull(), "unknown_office")
        .when(F.col("amount").isNull(), "no_amount")
    )
    return with_district(ledger, offices, "left").select(
        *ledger.columns, "district", reason.alias("reason")
    )


def find_unknown_offices(ledger: DataFrame, offices: DataFrame) -> DataFrame:
    """Summarise the offices that are missing from the configuration and therefore excluded from all reports."""
    return (
        with_district(ledger, offices, "left_anti")
        .groupBy("office")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("statement_id").alias("statements"),
            total("amount").alias("amount"),
            F.min("bank_date").alias("first_date"),
            F.max("bank_date").alias("last_date"),
        )
    )
