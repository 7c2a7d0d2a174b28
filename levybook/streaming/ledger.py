"""Streaming jobs over incoming ledger records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.configuration import Configuration
from levybook.functions.dates import LATE_AFTER_DAYS, delay_days, month_start
from levybook.functions.money import total
from levybook.operators import replays
from levybook.operators.ledger import usable_rows, with_district
from levybook.operators.rules import ACCOUNT, line_totals, match
from levybook.runtime import checkpoint
from levybook.sinks.merges import merge_aggregates, upsert
from levybook.sinks.stored_table import StoredTable
from levybook.streaming.base import StreamJob


class LiveLineTotals(StreamJob):
    """Maintains running line totals, deduplicating replayed records so each is counted exactly once.

    Duplicates can arrive at any time, so counted records are tracked indefinitely in a bitmap, one bit each.
    A duplicate has the same ``received_at`` as its original, so a batch only reads its own arrival-day partitions.
    """

    name = "line-totals"
    source = "ledger_records"

    def __init__(self, config: Configuration, out: str):
        super().__init__(config, out)
        self.totals = self._summary_table("line_totals")
        self.counted = StoredTable(
            self.spark, f"{self.out}/counted_records", "arrival_day"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        records_df = replays.with_bitmap_position(
            usable_rows(stream_df, self.config.offices)
        )
        return records_df.select(
            *replays.BITMAP_WORD_KEY, "bit", "bank_date", *ACCOUNT, "amount"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.counted.has_batch(batch_id):
            return
        bitmap_df = checkpoint(replays.build_bitmap_words(batch_df))
        seen_df = (
            self.counted.read(self.counted.partitions_of(bitmap_df))
            if self.counted.version
            else bitmap_df.limit(0)
        )
        bitmap_df = checkpoint(replays.with_seen_bits(bitmap_df, seen_df))
        unseen_df = replays.sum_unseen_amounts(
            batch_df, bitmap_df, by=["bank_date", *ACCOUNT]
        )
        increments_df = line_totals(unseen_df, self.config.rules).withColumn(
            "month", month_start()
        )
        merge_aggregates(
            self.totals,
            increments_df,
            ["month", "bank_date", "line_code", "district"],
            {"value": F.sum},
            batch_id,
        )
        # Mark records as counted last, so a retry after a partial failure finds the same unseen records.
        self.counted.append(replays.get_unseen_bits(bitmap_df), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().drop("month")


class ArrivalWindows(StreamJob):
    """Aggregates incoming records by district and hourly window, including counts of late and unreadable records."""

    name = "arrivals"
    source = "ledger_records"
    stateful = True

    def __init__(self, config: Configuration, out: str):
        super().__init__(config, out)
        self.hours = self._summary_table("arrival_windows")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hour_start = F.expr(
            "timestampadd(HOUR, hour(received_at), CAST(date(received_at) AS timestamp_ntz))"
        )
        return (
            with_district(stream_df, self.config.offices)
            .groupBy("district", hour_start.alias("hour_start"))
            .agg(
                F.count("*").alias("records"),
                F.count_if(delay_days() >= LATE_AFTER_DAYS).alias("late_records"),
                F.count_if(
                    F.col("bank_date").isNull() | F.col("amount").isNull()
                ).alias("unreadable"),
                total("amount").alias("amount"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(
            self.hours,
            batch_df.withColumn("month", month_start("hour_start")),
            ["district", "hour_start"],
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("month")


class UnmatchedCodeAlerts(StreamJob):
    """Emits one alert per code with nonzero amounts that match no rule, and maintains the code's running total.

    Mistyped codes have unbounded cardinality, so the totals are partitioned by hash bucket and a batch
    only touches the buckets of its own codes.
    """

    name = "unmatched-codes"
    source = "ledger_records"
    _KEY = ["budget", "code"]
    _BUCKETS = 64

    def __init__(self, config: Configuration, out: str):
        super().__init__(config, out)
        self.alerts = StoredTable(self.spark, f"{self.out}/alerts")
        self.codes = StoredTable(self.spark, f"{self.out}/unmatched_codes", "bucket")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        records_df = usable_rows(stream_df, self.config.offices).filter(
            F.col("code").isNotNull() & (F.col("amount") != 0)
        )
        return match(records_df, self.config.rules, "left_anti").select(
            F.pmod(F.xxhash64(*self._KEY), F.lit(self._BUCKETS)).alias("bucket"),
            *self._KEY,
            F.struct(
                F.col("received_at").alias("first_seen"),
                F.col("office").alias("first_office"),
            ).alias("first"),
            F.lit(1).alias("records"),
            "amount",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["bucket", *self._KEY]
        measures = {"first": F.min, "records": F.sum, "amount": F.sum}
        new_codes_df = codes_df = checkpoint(
            batch_df.groupBy(*keys).agg(
                *[agg_fn(name).alias(name) for name, agg_fn in measures.items()]
            )
        )
        if self.codes.version:
            new_codes_df = codes_df.join(
                self.codes.read(self.codes.partitions_of(codes_df)), keys, "left_anti"
            )
        # Write alerts first, so a retry after a partial failure does not treat new codes as already seen.
        self.alerts.append(
            self._shown(new_codes_df).withColumn("batch", F.lit(batch_id).cast("long")),
            batch_id,
        )
        merge_aggregates(self.codes, codes_df, keys, measures, batch_id)

    def result(self) -> DataFrame:
        return self._shown(self.codes.read())

    def _shown(self, codes_df: DataFrame) -> DataFrame:
        return codes_df.select(*self._KEY, "first.*", "records", "amount")
