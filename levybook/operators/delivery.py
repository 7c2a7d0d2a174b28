"""Statement delivery metrics: delays, missing statements and the impact of late-arriving data on totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levybook.functions.codes import LOCAL_BUDGET, STATE_BUDGET
from levybook.functions.dates import (
    LATE_AFTER_DAYS,
    delay_days,
    is_weekday,
    month_start,
    reporting_deadline,
)
from levybook.functions.money import total
from levybook.operators.ledger import with_district
from levybook.operators.rules import accounts, match, weighted_amount
from levybook.runtime import checkpoint, sorted_dates_array, with_grid


def compute_statement_delays(ledger: DataFrame, offices: DataFrame) -> DataFrame:
    """Return one row per dated statement from a configured office, with attributes taken from its first record."""
    attribute_cols = ("office", "bank_date", "delay")
    # Integers support hash aggregation but structs require sort aggregation, so deduplicate the records first.
    deduplicated = (
        ledger.withColumn("delay", delay_days())
        .groupBy("statement_id", *attribute_cols)
        .agg(F.min("record_no").alias("record_no"))
    )
    statements = (
        deduplicated.groupBy("statement_id")
        .agg(F.min_by(F.struct(*attribute_cols), "record_no").alias("first"))
        .select("statement_id", "first.*")
        .filter(F.col("bank_date").isNotNull())
    )
    return with_district(statements, offices, "left_semi").withColumn(
        "late", F.col("delay") >= LATE_AFTER_DAYS
    )


def summarize_timeliness(delays: DataFrame) -> DataFrame:
    """Summarise delays per office and month. The exact median is computed from a histogram of the delays."""
    histogram = delays.groupBy(
        "office", month_start().alias("month"), "delay", "late"
    ).count()
    window = Window.partitionBy("office", "month")
    at_or_above_median = 2 * F.sum("count").over(window.orderBy("delay")) >= F.sum(
        "count"
    ).over(window)
    return (
        histogram.withColumn("past_the_middle", at_or_above_median)
        .groupBy("office", "month")
        .agg(
            F.sum("count").alias("statements"),
            total("count", F.col("late")).alias("late"),
            F.min(F.when(F.col("past_the_middle"), F.col("delay"))).alias(
                "median_delay"
            ),
            F.max("delay").alias("max_delay"),
        )
    )


def find_statement_gaps(ledger: DataFrame, offices: DataFrame) -> DataFrame:
    """Find runs of consecutive business days on which an office has no records for a budget.

    A business day is a weekday on which any office has records. Gaps are detected between consecutive
    observed days, which avoids a cross join of all offices and days.
    """
    observed = checkpoint(
        ledger.filter(is_weekday()).select("office", "budget", "bank_date").distinct()
    )
    calendar = sorted_dates_array(observed)
    budgets = [STATE_BUDGET, LOCAL_BUDGET]
    observed_days = with_district(
        observed.filter(F.col("budget").isin(budgets)), offices
    ).select(
        "office",
        "budget",
        "district",
        F.array_position(calendar, F.col("bank_date")).cast("int").alias("day"),
    )
    # Add a sentinel day just past the end of the calendar so that ongoing gaps are detected.
    sentinels = offices.withColumn("budget", F.explode(F.lit(budgets))).select(
        "office", "budget", "district", (F.size(calendar) + 1).alias("day")
    )
    day, prev_day = F.col("day"), F.col("before")
    return (
        observed_days.unionByName(sentinels)
        .withColumn(
            "before",
            F.lag("day", 1, 0).over(
                Window.partitionBy("office", "budget").orderBy("day")
            ),
        )
        .filter(day - prev_day > 1)
        .select(
            "office",
            "budget",
            F.element_at(calendar, prev_day + 1).alias("first_date"),
            F.element_at(calendar, day - 1).alias("last_date"),
            "district",
            (day - prev_day - 1).alias("days"),
            (day > F.size(calendar)).alias("ongoing"),
        )
    )


def impute_missing_days(rows: DataFrame, iterations: int = 10) -> DataFrame:
    """Impute missing weekday receipts as the product of an office size factor and a daily activity factor.

    The two factors are fitted alternately to the observed totals, of which there is at most one per
    office and day.
    """
    totals = (
        rows.filter((F.col("amount") > 0) & is_weekday())
        .groupBy("office", "district", "bank_date")
        .agg(F.sum("amount").cast("double").alias("amount"))
        .withColumn("day_factor", F.lit(1.0))
    )
    by_office = Window.partitionBy("office")
    by_day = Window.partitionBy("bank_date")
    for _ in range(iterations):
        totals = totals.withColumn(
            "office_factor",
            F.sum("amount").over(by_office) / F.sum("day_factor").over(by_office),
        )
        totals = checkpoint(
            totals.withColumn(
                "day_factor",
                F.sum("amount").over(by_day) / F.sum("office_factor").over(by_day),
            )
        )

    days = totals.groupBy("bank_date", "day_factor").agg(
        F.collect_list("office").alias("observed")
    )
    missing_offices = F.filter(
        "offices", lambda office: ~F.array_contains("observed", office["office"])
    )
    return (
        with_grid(
            days,
            "offices",
            totals.select("office", "district", "office_factor").distinct(),
        )
        .select("bank_date", "day_factor", F.inline(missing_offices))
        .select(
            "office",
            "bank_date",
            "district",
            (F.col("office_factor") * F.col("day_factor")).alias("estimate"),
        )
    )


def find_late_revisions(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the initial and final values of line totals revised by rows that missed the reporting deadline."""
    flagged_rows = rows.withColumn("late", F.col("received_at") >= reporting_deadline())
    value = weighted_amount()
    return (
        match(
            accounts(
                flagged_rows, ["bank_date", "late"], received_at=F.max("received_at")
            ),
            rules,
        )
        .groupBy("bank_date", "line_code", "district")
        .agg(
            total(value, ~F.col("late")).alias("first_value"),
            F.sum(value).alias("final_value"),
            F.sum(F.when(F.col("late"), value)).alias("revision"),
            F.max("received_at").alias("settled_at"),
        )
        .filter(F.col("revision").isNotNull())
    )
