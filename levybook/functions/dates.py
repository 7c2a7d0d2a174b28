"""Bank date parsing, formatting, periods and deadlines. All are independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A statement is late if it arrives at least this many calendar days after its bank date.
LATE_AFTER_DAYS = 2


def parse_base36_date(month_and_day: Column, year: int) -> Column:
    """Parse two base-36 digits as month and day, e.g. ``5D`` is 13 May. Returns null for an invalid date."""
    month, day = (
        F.conv(F.substring(month_and_day, position, 1), 36, 10) for position in (1, 2)
    )
    date_str = F.concat(F.lit(f"{year:04d}-"), month, F.lit("-"), day)
    return F.when(month_and_day.rlike(r"\A[0-9A-Za-z]{2}\z"), date_str.try_cast("date"))


def date_label(date_col: Column) -> Column:
    return F.date_format(date_col, "dd.MM.yyyy")


def format_compact_date(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyyMMdd")


def document_name(date_col: Column, extension: str) -> Column:
    """Return the report file name for a date: ``bankMMDD.<extension>``."""
    return F.concat(
        F.lit("bank"), F.date_format(date_col, "MMdd"), F.lit(f".{extension}")
    )


def snapshot_name(date_col: Column) -> Column:
    return F.concat(F.lit("bank"), format_compact_date(date_col))


def month_start(date_col: Column | str = "bank_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def is_weekday(date_col: Column | str = "bank_date") -> Column:
    return F.weekday(date_col) < 5


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Check whether a date column is in ``dates``, using a predicate that can be pushed down to the scan."""
    if not dates:
        return F.lit(False)
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"`{column}` IN ({literals})")


def received_between(start: datetime | None, end: datetime | None) -> Column:
    """Check whether ``received_at`` is in the interval ``[start, end)``. ``None`` leaves that side unbounded."""

    def is_before(timestamp: datetime) -> Column:
        return F.col("received_at") < F.lit(timestamp.isoformat()).cast("timestamp_ntz")

    return (~is_before(start) if start else F.lit(True)) & (
        is_before(end) if end else F.lit(True)
    )


def delay_days() -> Column:
    """Return the number of calendar days from ``bank_date`` to ``received_at``."""
    return F.datediff(F.col("received_at").cast("date"), "bank_date")


def reporting_deadline() -> Column:
    """Return noon on the day after ``bank_date``, when that date's report is first issued."""
    return F.col("bank_date").cast("timestamp_ntz") + F.expr("INTERVAL 36 HOURS")
