"""Daily snapshots of the ledger, its intermediate totals and the layout used to compute them."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levybook.functions.dates import snapshot_name
from levybook.functions.money import VALUE_TYPE, or_zero, total
from levybook.operators.digest import InboxDigest
from levybook.operators.layout import FOOTER, MAIN, filter_block
from levybook.operators.report import build_crosstab
from levybook.presentation import Presentation
from levybook.runtime import collect_distinct_dates, run_concurrently, with_grid
from levybook.sinks.stored_table import StoredTable


class SnapshotStore:
    """Five tables under one folder, partitioned by bank date, plus ``layouts`` with one row per snapshot date."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        presentation: Presentation = Presentation(),
    ):
        self.spark = spark
        self._columns = presentation.district_columns
        self._money = {
            "ledger": ["amount"],
            "rule_totals": ["value"],
            "line_totals": ["value"],
            "main_pivot": list(self._columns),
            "footer_pivot": list(self._columns),
        }
        self.tables = {
            name: StoredTable(
                spark,
                f"{folder}/{name}",
                "bank_date",
                small_partitions=name != "ledger",
            )
            for name in self._money
        }
        self.layouts = StoredTable(spark, f"{folder}/layouts")

    def save(self, digest: InboxDigest, layout: DataFrame) -> set[date]:
        """Overwrite the digest's dates in every table and return them. Other dates are left unchanged."""
        dates_df = digest.dates().select("bank_date")
        dates = collect_distinct_dates(dates_df)
        dfs_by_table = {
            "ledger": digest.records(),
            "rule_totals": digest.rule_totals(),
            "line_totals": digest.line_totals(),
            "main_pivot": self._pivot(digest, filter_block(layout, MAIN)),
            "footer_pivot": self._pivot(digest, filter_block(layout, FOOTER)),
        }
        run_concurrently(
            self.spark,
            *[
                partial(self.tables[name].replace, df, dates)
                for name, df in dfs_by_table.items()
            ],
        )
        layouts_df = with_grid(
            dates_df.withColumn("snapshot_name", snapshot_name(F.col("bank_date"))),
            "lines",
            layout,
        )
        if self.layouts.version:
            layouts_df = layouts_df.unionByName(
                self.layouts.read().filter(~F.col("bank_date").isin(dates))
            )
        self.layouts.overwrite(layouts_df)
        return dates

    def _pivot(self, digest: InboxDigest, lines_df: DataFrame) -> DataFrame:
        """Pivot line totals by district. Unlike in the printed report, unmatched cells stay null."""
        rows_df = lines_df.withColumn("line_codes", F.array("line_code"))
        crosstab_df = build_crosstab(
            digest.line_totals(keep_unmatched=True), rows_df, columns=self._columns
        )
        cells = [F.get("cells", 0)[name].alias(name) for name in self._columns]
        return crosstab_df.select("bank_date", "line_code", "line_no", "name", *cells)

    def summary(self) -> DataFrame:
        """Return the row count and total amount per table and snapshot date, computed from the stored data."""

        def summarize_table(name: str) -> DataFrame:
            row_total = sum(map(or_zero, self._money[name]), F.lit(0))
            return (
                self.tables[name]
                .read()
                .groupBy("bank_date", F.lit(name).alias("table_name"))
                .agg(
                    F.count("*").alias("row_count"),
                    F.sum(row_total).cast(VALUE_TYPE).alias("value_sum"),
                )
            )

        expected_df = self.layouts.read().select(
            "bank_date", F.explode(F.lit(list(self.tables))).alias("table_name")
        )
        return (
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True),
                map(summarize_table, self.tables),
                expected_df,
            )
            .groupBy("bank_date", "table_name")
            .agg(
                total("row_count").alias("row_count"),
                total("value_sum").alias("value_sum"),
            )
        )
