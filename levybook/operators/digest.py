"""Compute all the aggregates that reports need in a single scan of the inbox."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.operators.rules import RULE_KEY, match, weighted_amount
from levybook.runtime import checkpoint, spread, stage
from levybook.sources import statements


class InboxDigest:
    """Rule totals, file counts and rejections for validated statement files, computed once and checkpointed.

    Each file produces one file-level row and, if it is accepted, one more row per record. Both kinds
    go through the same aggregation. The result has one row per date, district and rule, one per
    distinct accepted file name, and one per rejected file.

    If ``districts`` is given, files from other districts are validated and counted, but their amounts
    are not aggregated. ``keep_records`` materialises the decoded rows and aggregates from that copy,
    so that :meth:`records` does not need a second scan either.
    """

    def __init__(
        self,
        validated_files: DataFrame,
        rules: DataFrame,
        *,
        districts: Sequence[int] | None = None,
        skip_deleted: bool = False,
        keep_records: bool = False,
    ):
        is_accepted = statements.is_accepted()
        should_decode = (
            is_accepted
            if districts is None
            else is_accepted & F.col("district").isin(*districts)
        )
        file_row = F.array(F.lit(None).cast("binary"))
        raw_rows = F.when(should_decode, F.concat(file_row, "raw_records")).otherwise(
            file_row
        )
        rows = validated_files.select(
            "*", F.posexplode(raw_rows).alias("record_no", "raw")
        )
        is_file_row = F.col("record_no") == 0
        rejection = F.struct(
            *statements.REFUSAL_COLUMNS, F.col("status").alias("reason")
        )
        file_cols = {
            "refusal": F.when(~is_accepted, rejection),
            "accepted_name": F.when(is_accepted & is_file_row, F.col("file_name")),
            "records": F.when(is_file_row, F.col("records")),
        }
        decoded = statements.with_record_fields(rows.withColumns(file_cols)).select(
            *statements.LEDGER_COLUMNS, *file_cols
        )
        if skip_deleted:
            decoded = decoded.filter(~F.col("deleted").eqNullSafe(True))
        if keep_records:
            decoded = stage(decoded)
        self._records = decoded.filter(~is_file_row).drop(*file_cols)
        self._sums = checkpoint(
            match(decoded, rules, "left")
            .groupBy(
                "bank_date",
                "district",
                *RULE_KEY,
                "line_code",
                "coef",
                "accepted_name",
                "refusal",
            )
            .agg(
                F.count("*").alias("rows"),
                F.sum("records").alias("records"),
                F.sum("amount").alias("amount"),
            )
            .withColumn("value", weighted_amount())
        )

    def is_empty(self) -> bool:
        """Return whether no statements were selected, either accepted or rejected."""
        return self._sums.isEmpty()

    def records(self) -> DataFrame:
        """Return the decoded records that were aggregated."""
        return self._records

    def refusals(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        return self._sums.filter(F.col("refusal").isNotNull()).select("refusal.*")

    def dates(self) -> DataFrame:
        """Return one row per reporting date: any date with an accepted file, even an empty one."""
        return (
            self._sums.filter(F.col("accepted_name").isNotNull())
            .groupBy("bank_date")
            .agg(
                F.sum("rows").alias("files"),
                F.sum("records").alias("records"),
                F.min("accepted_name").alias("first_file"),
            )
        )

    def rule_totals(self) -> DataFrame:
        matched = self._sums.filter(F.col("line_code").isNotNull())
        return matched.select("bank_date", *RULE_KEY, "district", "line_code", "value")

    def line_totals(self, *, keep_unmatched: bool = False) -> DataFrame:
        """Return line totals partitioned by date. ``keep_unmatched`` keeps every date, with a null ``line_code``."""
        row_filter = (
            F.col("refusal").isNull()
            if keep_unmatched
            else F.col("line_code").isNotNull()
        )
        by_date = spread(self._sums.filter(row_filter), "bank_date")
        return by_date.groupBy("bank_date", "line_code", "district").agg(
            F.sum("value").alias("value")
        )
