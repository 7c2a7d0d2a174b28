"""Parse dBASE file headers and field descriptors, independently of the record contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.functions.binary import (
    byte_slice,
    decode_latin1,
    strided_slices,
    decode_unsigned_le,
)
from levybook.functions.money import array_sum

# Offset and width of the header's unsigned little-endian integers.
HEADER_FIELDS = {
    "record_count": (4, 4),
    "header_length": (8, 2),
    "record_length": (10, 2),
}
HEADER_FIELDS_END = 12
FIXED_HEADER_BYTES = 32

# Offset and width of the parts of a field descriptor.
FIELD_NAME = (0, 11)
FIELD_TYPE = (11, 1)
FIELD_WIDTH = (16, 1)
DESCRIPTOR_BYTES = 32

END_OF_DESCRIPTORS = b"\x0d"
END_OF_FILE = b"\x1a"


def with_header(files_df: DataFrame) -> DataFrame:
    """Add the size of ``content`` and its header fields. The fields are all null if any of them is truncated."""
    header_bytes = byte_slice(F.col("content"), 0, HEADER_FIELDS_END)
    with_size_df = files_df.withColumns(
        {"size_bytes": F.length("content").cast("long"), "head": header_bytes}
    )
    has_all_fields = F.col("size_bytes") >= HEADER_FIELDS_END
    fields = {
        name: F.when(has_all_fields, decode_unsigned_le(F.col("head"), *span))
        for name, span in HEADER_FIELDS.items()
    }
    return with_size_df.withColumns(fields).drop("head")


def spare_bytes() -> Column:
    """Return the actual file size minus the size implied by the header; negative for a truncated file."""
    return (
        F.col("size_bytes")
        - F.col("header_length")
        - F.col("record_count") * F.col("record_length")
    )


def descriptor_area() -> Column:
    """Return the bytes between the fixed header and the records. Requires the columns from :func:`with_header`."""
    length = F.greatest(F.col("header_length") - FIXED_HEADER_BYTES, F.lit(0))
    return F.substring("content", FIXED_HEADER_BYTES + 1, length.cast("int"))


def with_fields(df: DataFrame, descriptor_bytes: Column) -> DataFrame:
    """Add ``fields``, the ordered array of field definitions parsed from a :func:`descriptor_area`."""
    max_descriptors = F.floor(F.length(descriptor_bytes) / DESCRIPTOR_BYTES)
    slices = strided_slices(
        descriptor_bytes,
        F.lit(0),
        max_descriptors,
        F.lit(DESCRIPTOR_BYTES),
        DESCRIPTOR_BYTES,
    )
    terminator_flags = F.transform(
        "fields", lambda descriptor: byte_slice(descriptor, 0, 1) == END_OF_DESCRIPTORS
    )
    descriptors = F.slice(
        "fields",
        1,
        (F.array_position(F.array_append(terminator_flags, True), True) - 1).cast(
            "int"
        ),
    )

    def parse_descriptor(descriptor: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("field_no"),
            F.substring_index(
                decode_latin1(byte_slice(descriptor, *FIELD_NAME)), "\0", 1
            ).alias("field_name"),
            decode_latin1(byte_slice(descriptor, *FIELD_TYPE)).alias("field_type"),
            decode_unsigned_le(descriptor, *FIELD_WIDTH).cast("int").alias("width"),
        )

    def add_record_offset(field: Column, index: Column) -> Column:
        preceding_widths = F.slice(F.col("fields")["width"], 1, index)
        return field.withField("record_offset", 1 + array_sum(preceding_widths, "int"))

    return (
        df.withColumn("fields", slices)
        .withColumn("fields", F.transform(descriptors, parse_descriptor))
        .withColumn("fields", F.transform("fields", add_record_offset))
    )


def profile_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its header values and actual size."""
    return with_header(files_df).select(
        "file_id",
        "size_bytes",
        "record_count",
        F.col("header_length").cast("int"),
        F.col("record_length").cast("int"),
        spare_bytes().alias("spare_bytes"),
        (F.substring("content", -1, 1) == END_OF_FILE).alias("end_mark"),
    )


def build_field_catalog(files_df: DataFrame) -> DataFrame:
    """Return one row per file and declared field, with the field's name, type, width and record offset."""
    fields_df = with_fields(with_header(files_df), descriptor_area())
    return fields_df.select("file_id", F.inline_outer("fields")).filter(
        F.col("field_no").isNotNull()
    )
