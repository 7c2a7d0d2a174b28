"""Ledger maintenance jobs: compact the history and merge reissued statements into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.configuration import Configuration
from levybook.functions.dates import month_start
from levybook.functions.money import total
from levybook.jobs.intake import triage_inbox
from levybook.operators.ledger import RECORD_KEY, with_rejection_reason
from levybook.operators.replays import deduplicate_records
from levybook.operators.versions import get_latest_versions
from levybook.runtime import (
    collect_distinct_dates,
    prepare_lookup,
    stage,
    run_concurrently,
)
from levybook.sinks import quarantine
from levybook.sinks.stored_table import StoredTable
from levybook.sources import statements

KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"
# An incoming statement replaces all stored rows that share this key.
_MERGE_KEY = ["bank_date", "office", "budget"]


def compact_ledger(ledger: DataFrame, config: Configuration, out: str) -> DataFrame:
    """Rewrite the history as ``<out>/clean_ledger``: replays dropped, unusable rows quarantined.

    A rerun replaces both tables. Each stored row says how many ``replays`` of it were dropped. Returns
    the rows and money per office and outcome, counted from what was written, to check against the input.
    """
    clean_table = StoredTable(
        config.spark, f"{out}/clean_ledger", "month", sort_by=["bank_date", *RECORD_KEY]
    )
    quarantine_table = quarantine.table(config.spark, out, quarantine.COMPACTION)
    validated_df = with_rejection_reason(deduplicate_records(ledger), config.offices)
    is_valid = F.col("reason").isNull()
    run_concurrently(
        config.spark,
        lambda: clean_table.overwrite(
            validated_df.filter(is_valid)
            .drop("reason")
            .withColumn("month", month_start())
        ),
        lambda: quarantine_table.overwrite(validated_df.filter(~is_valid)),
    )

    written_df = (
        clean_table.read()
        .withColumn("reason", F.lit(KEPT))
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
    )
    outcomes = F.stack(
        F.lit(2), "reason", F.lit(1).cast("long"), F.lit("replay"), "replays"
    )
    return (
        written_df.select("office", "amount", outcomes.alias("outcome", "times"))
        .filter(F.col("times") > 0)
        .groupBy("office", "outcome")
        .agg(
            F.sum("times").alias("records"),
            total(F.col("amount") * F.col("times")).alias("amount"),
        )
    )


class MergedLedger:
    """A ledger in ``<out>/merged_ledger`` into which the latest statements are upserted.

    Rows from the history have a ``statement_id`` and rows from an inbox have a ``file_id``.
    ``action`` records whether a row was kept, replaced or inserted.
    """

    def __init__(self, config: Configuration, out: str):
        self._config, self._out = config, out
        self.table = StoredTable(config.spark, f"{out}/merged_ledger", "bank_date")

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from the history, unless it already exists."""
        if not self.table.version:
            self.table.append(
                history.withColumns(
                    {"file_id": F.lit(None).cast("long"), "action": F.lit(KEPT)}
                )
            )

    def merge(self, files: DataFrame, year: int) -> None:
        """Replace the rows of each date, office and budget that has an accepted file, in one commit."""
        triaged_df = stage(triage_inbox(files, self._config, year).drop("amount"))
        incoming_df, _ = run_concurrently(
            self._config.spark,
            lambda: stage(
                get_latest_versions(triaged_df).select(*_MERGE_KEY, "file_id")
            ),
            lambda: quarantine.add(
                statements.refusals(triaged_df), self._out, quarantine.STATEMENTS
            ),
        )
        dates = collect_distinct_dates(incoming_df)
        existing_df = self.table.read(dates)
        actions_df = prepare_lookup(self._actions(existing_df, incoming_df))
        columns = [name for name in existing_df.columns if name != "statement_id"]
        file_actions_df = prepare_lookup(
            incoming_df.join(actions_df, _MERGE_KEY).select("file_id", "action")
        )
        records_df = statements.records(
            triaged_df.join(file_actions_df, "file_id"), columns
        )
        unchanged_df = existing_df.join(actions_df, _MERGE_KEY, "left_anti").select(
            *existing_df.columns
        )
        self.table.replace(
            unchanged_df.unionByName(records_df, allowMissingColumns=True), dates
        )

    @staticmethod
    def _actions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return the action for each incoming merge key. Merging the same files again preserves their action."""
        flagged_df = incoming_df.select(
            *_MERGE_KEY, "file_id", F.lit(True).alias("arrives")
        )
        file_flags_df = (
            existing_df.select(*_MERGE_KEY, "file_id", "action")
            .unionByName(flagged_df, allowMissingColumns=True)
            .groupBy(*_MERGE_KEY, "file_id")
            .agg(
                (F.count("arrives") > 0).alias("arrives"),
                F.bool_or(F.col("action") == REPLACED).alias("replaced"),
            )
        )
        is_replacement = F.bool_or(~F.col("arrives") | F.col("replaced"))
        actions_df = file_flags_df.groupBy(*_MERGE_KEY).agg(
            F.bool_or("arrives").alias("arrives"),
            F.when(is_replacement, REPLACED).otherwise(INSERTED).alias("action"),
        )
        return actions_df.filter("arrives").drop("arrives")

    def summary(self) -> DataFrame:
        """Return the record count and total amount per date, office, budget and merge action."""
        dated_df = self.table.read().filter(F.col("bank_date").isNotNull())
        return dated_df.groupBy(*_MERGE_KEY, "action").agg(
            F.count("*").alias("records"), total("amount").alias("amount")
        )
