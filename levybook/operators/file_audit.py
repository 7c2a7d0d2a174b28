"""Data quality audits of an inbox: rejected files, soft-deleted records and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.functions.money import total, apply_weight
from levybook.operators.rules import MATCH_FIELDS, match, weighted_amount
from levybook.runtime import checkpoint
from levybook.sources import dbase, statements


def compute_line_values(
    records: DataFrame, rules: DataFrame, output_col: str
) -> DataFrame:
    """Sum weighted amounts per date, office and line into ``output_col``, and count the contributing ``files``."""
    group_keys = ("bank_date", "office", "line_code", "district")
    return (
        match(records, rules)
        .groupBy(*group_keys, "file_id")
        .agg(F.sum(weighted_amount()).alias(output_col))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("files"), F.sum(output_col).alias(output_col))
    )


def compute_rejected_amounts(validated_files: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the amount that recoverable records in truncated or corrupt statements would add to each line."""
    return compute_line_values(
        statements.salvage_records(validated_files), rules, "withheld"
    )


def summarize_daily_deliveries(
    validated_files: DataFrame, offices: DataFrame
) -> DataFrame:
    """Count accepted files, rejected files and missing offices for each date with an accepted statement."""
    is_accepted = statements.is_accepted()
    return (
        validated_files.groupBy("bank_date")
        .agg(
            F.min(F.when(is_accepted, F.col("file_name"))).alias("first_file"),
            F.count_if(is_accepted).alias("files"),
            F.count_if(~is_accepted).alias("refused_files"),
            F.count_distinct(F.when(is_accepted, F.col("office"))).alias("offices"),
        )
        .filter(F.col("files") > 0)
        .withColumn(
            "silent_offices", offices.agg(F.count("*")).scalar() - F.col("offices")
        )
    )


def compute_deleted_record_impact(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the line totals affected by soft-deleted records, both with and without those records."""
    aggs = {
        "amount": F.sum("amount"),
        "live": total("amount", ~F.col("deleted")),
        "deleted": F.count_if("deleted"),
    }
    per_account = records.groupBy("bank_date", *MATCH_FIELDS).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    # Sum a line's rule coefficients into one weight so that each record is counted once per line.
    line_weights = (
        match(per_account, rules)
        .groupBy("bank_date", *MATCH_FIELDS, *aggs, "line_code")
        .agg(F.sum("coef").alias("weight"))
    )
    return (
        line_weights.groupBy("bank_date", "line_code", "district")
        .agg(
            F.sum(apply_weight(F.col("amount"), F.col("weight"))).alias("value_all"),
            F.sum(apply_weight(F.col("live"), F.col("weight"))).alias("value_live"),
            F.sum("deleted").alias("deleted_records"),
        )
        .filter(F.col("deleted_records") > 0)
    )


def detect_layout_drift(files: DataFrame) -> DataFrame:
    """Return the field layouts that each office declares. Headers are deduplicated so each is parsed only once."""
    headers = (
        dbase.with_header(files)
        .groupBy("office", dbase.descriptor_area().alias("area"))
        .agg(
            F.count("*").alias("files"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )

    def format_field(field: Column) -> Column:
        return F.concat_ws(
            ":", field["field_name"], field["field_type"], field["width"]
        )

    def has_field(offset: int, width: int) -> Column:
        return F.exists(
            "fields",
            lambda field: (field["record_offset"] == offset)
            & (field["width"] == width),
        )

    offsets_match = (
        has_field(*statements.SECTION)
        & has_field(*statements.CODE)
        & has_field(*statements.AMOUNT)
    )
    layouts = checkpoint(
        dbase.with_fields(headers, F.col("area"))
        .groupBy(
            "office",
            F.array_join(F.transform("fields", format_field), ",").alias("layout"),
        )
        .agg(
            F.sum("files").alias("files"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.bool_and(offsets_match).alias("offsets_hold"),
        )
    ).filter(F.col("layout") != "")
    layout_frequencies = layouts.groupBy("layout").agg(
        (-F.sum("files")).alias("rarity")
    )
    most_common_layout = layout_frequencies.agg(
        F.min(F.struct("rarity", "layout"))["layout"]
    ).scalar()
    is_most_common = (F.col("layout") == most_common_layout).alias("usual")
    return layouts.select(
        "office",
        "layout",
        "files",
        "first_seen",
        "last_seen",
        is_most_common,
        "offsets_hold",
    )
