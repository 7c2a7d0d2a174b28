"""Exact monetary arithmetic. Amounts are integer minor units; weighted values keep six decimals until display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(38,6)"
# Wide enough to sum any file without overflow, even when large intermediate sums later cancel out.
SUM_TYPE = "decimal(38,0)"
MINOR_PER_MAJOR = 100
DEFAULT_THOUSANDS_SEPARATOR = "'"


def zero_value() -> Column:
    return F.lit(0).cast(VALUE_TYPE)


def or_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def total(number: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``. Returns 0 instead of null when there are no values."""
    column = F.col(number) if isinstance(number, str) else number
    return or_zero(F.sum(column if where is None else F.when(where, column)))


def array_sum(numbers: Column, data_type: str = SUM_TYPE) -> Column:
    """Sum the elements of an array. Returns 0 if it is empty and null if it contains a null."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def to_bigint_checked(exact_sum: Column | str) -> Column:
    """Cast an exact sum to ``bigint``, raising an error on overflow regardless of ANSI mode."""
    value = F.col(exact_sum) if isinstance(exact_sum, str) else exact_sum
    overflow_error = F.raise_error(
        F.concat(
            F.lit("The sum "), value.cast("string"), F.lit(" does not fit in 64 bits.")
        )
    )
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast("bigint"), overflow_error)
    )


def apply_weight(amount: Column, weight: Column) -> Column:
    return (amount * weight).cast(VALUE_TYPE)


def to_units(value: Column) -> Column:
    """Convert minor units to whole major units, rounding half to even.

    Rounds before dividing, because the division loses precision and could turn a near tie into a tie.
    """
    return (F.bround(value.cast(VALUE_TYPE), -2) / MINOR_PER_MAJOR).cast("long")


def to_major_units(value: Column) -> Column:
    """Convert minor units to unrounded floating-point major units, for use in statistics."""
    return value.cast("double") / MINOR_PER_MAJOR


def resolve_thousands_separator(separator: str) -> str:
    """Return ``separator`` if it is a single character other than a digit or letter, otherwise an apostrophe."""
    return (
        separator
        if len(separator) == 1 and not (separator.isdigit() or separator.isalpha())
        else DEFAULT_THOUSANDS_SEPARATOR
    )


def format_thousands(units: Column, separator: str | None = " ") -> Column:
    """Format an integer with a thousands separator, or without digit grouping if ``separator`` is ``None``."""
    if separator is None:
        return units.cast("string")
    return F.replace(
        F.format_number(units, 0),
        F.lit(","),
        F.lit(resolve_thousands_separator(separator)),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the floating-point quotient, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
