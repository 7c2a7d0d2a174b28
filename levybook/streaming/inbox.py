"""Streaming jobs that process incoming statements and archives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.configuration import Configuration
from levybook.functions.codes import LOCAL_BUDGET, STATE_BUDGET
from levybook.functions.dates import is_in_dates, month_start, reporting_deadline
from levybook.functions.money import to_bigint_checked
from levybook.jobs.intake import triage_inbox
from levybook.operators.digest import InboxDigest
from levybook.operators.layout import MAIN, filter_block
from levybook.operators.report import build_crosstab, round_to_units
from levybook.operators.versions import STATEMENT_KEY, VERSION_ORDER
from levybook.runtime import (
    checkpoint,
    collect_distinct_dates,
    spread,
    run_concurrently,
)
from levybook.sinks import quarantine
from levybook.sinks.merges import merge_aggregates, upsert
from levybook.sinks.stored_table import StoredTable
from levybook.sources import archives, statements
from levybook.sources.statements import is_accepted
from levybook.streaming.base import StreamJob


class StatementJob(StreamJob):
    """Base class for jobs that consume triaged statements. ``year`` supplies the year of their bank dates."""

    source = "statement_files"

    def __init__(self, config: Configuration, out: str, year: int):
        super().__init__(config, out)
        self.year = year

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return triage_inbox(stream_df, self.config, self.year)


class StatementIngest(StatementJob):
    """Appends accepted statements to the ledger and rejected ones to the quarantine table."""

    name = "ingest"

    def __init__(self, config: Configuration, out: str, year: int):
        super().__init__(config, out, year)
        self.ledger = StoredTable(self.spark, f"{self.out}/ledger", "bank_date")
        self.refused = quarantine.table(self.spark, self.out, quarantine.STATEMENTS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return super().transform(stream_df).drop("amount")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.refused.append(statements.refusals(validated_df), batch_id),
            lambda: self.ledger.append(statements.records(validated_df), batch_id),
        )

    def result(self) -> DataFrame:
        return (
            self.ledger.read()
            .groupBy("bank_date", "office", "budget")
            .agg(
                F.count_if(F.col("record_no") == 1).alias("files"),
                F.count("*").alias("records"),
                F.sum("amount").alias("amount"),
            )
        )


class LiveReport(StatementJob):
    """Maintains the main report for each date. Exact totals are also stored, so rounding errors never accumulate."""

    name = "report"

    def __init__(self, config: Configuration, out: str, year: int):
        super().__init__(config, out, year)
        self.totals = self._summary_table("line_totals")
        self.reports = self._summary_table("daily_reports", "bank_date")
        self.refused = quarantine.table(self.spark, self.out, quarantine.STATEMENTS)
        self._rows = checkpoint(filter_block(config.styled_rows, MAIN))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return super().transform(stream_df).drop("amount")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        digest = InboxDigest(
            batch_df, self.config.rules, districts=self.config.presentation.districts
        )
        batch_totals_df = digest.line_totals(keep_unmatched=True).withColumn(
            "month", month_start()
        )
        merge_keys = ["month", "bank_date", "line_code", "district"]
        affected_dates, _, _ = run_concurrently(
            self.spark,
            lambda: collect_distinct_dates(digest.dates()),
            lambda: self.refused.append(digest.refusals(), batch_id),
            lambda: merge_aggregates(
                self.totals, batch_totals_df, merge_keys, {"value": F.sum}, batch_id
            ),
        )
        totals_df = self.totals.read(
            {day.replace(day=1) for day in affected_dates}
        ).filter(is_in_dates("bank_date", affected_dates))
        columns = self.config.columns
        report_df = round_to_units(
            build_crosstab(spread(totals_df, "bank_date"), self._rows, columns=columns),
            columns,
        )
        self.reports.replace(
            report_df.select("bank_date", "row_no", "name", "style", *columns),
            affected_dates,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.reports.read()


class LatestStatements(StatementJob):
    """Tracks the earliest and latest version of each statement, regardless of arrival order."""

    name = "latest-statements"

    def __init__(self, config: Configuration, out: str, year: int):
        super().__init__(config, out, year)
        self.versions = StoredTable(
            self.spark, f"{self.out}/statement_versions", "bank_date"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        version = F.struct(*VERSION_ORDER, "records", "amount")
        return (
            super()
            .transform(stream_df)
            .filter(is_accepted())
            .select(*STATEMENT_KEY, version.alias("latest"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        versions_df = batch_df.withColumns(
            {"versions": F.lit(1), "earliest": F.col("latest")}
        )
        aggregations = {"versions": F.sum, "earliest": F.min, "latest": F.max}
        merge_aggregates(
            self.versions, versions_df, STATEMENT_KEY, aggregations, batch_id
        )

    def result(self) -> DataFrame:
        return self.versions.read().select(
            *STATEMENT_KEY,
            "versions",
            "latest.file_id",
            "latest.records",
            to_bigint_checked("latest.amount").alias("amount"),
            to_bigint_checked(F.col("latest.amount") - F.col("earliest.amount")).alias(
                "correction"
            ),
        )


class BudgetPairing(StatementJob):
    """Tracks whether each office delivered both its state and local statements for a date before the deadline."""

    name = "budget-pairing"
    stateful = True

    def __init__(self, config: Configuration, out: str, year: int):
        super().__init__(config, out, year)
        self.statuses = self._summary_table("budget_pairing")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        budget_by_column = {"state_at": STATE_BUDGET, "local_at": LOCAL_BUDGET}
        budget = F.col("budget")
        status = (
            F.when(F.col("local_at").isNull(), "state_only")
            .when(F.col("state_at").isNull(), "local_only")
            .when(F.greatest(*budget_by_column) < reporting_deadline(), "on_time")
            .otherwise("late")
        )
        return (
            super()
            .transform(stream_df)
            .filter(is_accepted() & budget.isin(*budget_by_column.values()))
            .groupBy("bank_date", "office")
            .agg(
                *[
                    F.min(F.when(budget == code, F.col("received_at"))).alias(name)
                    for name, code in budget_by_column.items()
                ]
            )
            .withColumn("status", status)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            self.statuses,
            batch_df.withColumn("month", month_start()),
            ["bank_date", "office"],
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.statuses.read().drop("month")


class ContributionTotals(StreamJob):
    """Maintains social contribution totals per date and district."""

    name = "contribution-totals"
    source = "contribution_archives"

    def __init__(self, config: Configuration, out: str):
        super().__init__(config, out)
        self.totals = self._summary_table("contribution_totals")
        self.refused = quarantine.table(self.spark, self.out, quarantine.ARCHIVES)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(
            archives.triage(batch_df, self.config.districts_by_office)
        )
        entries_df = archives.members(
            validated_df.filter(is_accepted()), self.config.offices
        )
        increments_df = entries_df.withColumns(
            {"month": month_start(), "entries": F.lit(1)}
        )
        aggregations = {"entries": F.sum, "records": F.sum, "amount": F.sum}
        run_concurrently(
            self.spark,
            lambda: self.refused.append(archives.refusals(validated_df), batch_id),
            lambda: merge_aggregates(
                self.totals,
                increments_df,
                ["month", "bank_date", "district"],
                aggregations,
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return (
            self.totals.read()
            .drop("month")
            .withColumn("amount", to_bigint_checked("amount"))
        )
