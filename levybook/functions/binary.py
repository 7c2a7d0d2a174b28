"""Column expressions for parsing fixed-width binary fields. Offsets are zero-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid amount: ASCII digits with an optional sign directly before them, padded by spaces only.
AMOUNT_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def byte_slice(data: Column, offset: int, width: int) -> Column:
    return F.substring(data, offset + 1, width)


def decode_unsigned_le(data: Column, offset: int, width: int) -> Column:
    """Decode an unsigned little-endian integer of up to seven bytes. Returns null if ``data`` is too short."""
    big_endian = F.concat(
        *[byte_slice(data, offset + i, 1) for i in reversed(range(width))]
    )
    return F.when(
        F.length(data) >= offset + width, F.conv(F.hex(big_endian), 16, 10).cast("long")
    )


def decode_latin1(data: Column) -> Column:
    """Decode as Latin-1 (one character per byte), which never fails and preserves byte offsets."""
    return F.decode(data, "ISO-8859-1")


def is_amount(field: Column) -> Column:
    return field.cast("string").rlike(AMOUNT_PATTERN)


def to_amount(field: Column) -> Column:
    """Parse a field validated by :func:`is_amount` as an integer."""
    return field.cast("string").try_cast("long")


def strided_slices(
    data: Column, offset: Column, count: Column, stride: Column, width: int
) -> Column:
    """Return an array of ``count`` slices of ``width`` bytes, ``stride`` bytes apart; empty unless ``count`` > 0."""
    starts = F.sequence(offset + 1, offset + 1 + (count - 1) * stride, stride).cast(
        "array<int>"
    )
    # Spark copies a binary column each time it is read. Binding it to a lambda variable reads it
    # once per file rather than once per record, which would be quadratic in the file size.
    slices = F.transform(
        F.array(data),
        lambda content: F.transform(
            starts, lambda start: F.substring(content, start, width)
        ),
    )
    return F.when(count > 0, slices[0]).otherwise(F.array().cast("array<binary>"))
