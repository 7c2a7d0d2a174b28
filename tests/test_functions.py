"""Tests for column functions: rounding, digit grouping, dates, file names and binary fields."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from levybook.functions import binary, codes, dates, markup, money
from tests.expected import units

batches = settings(max_examples=5, deadline=None, database=None)


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_only_exact_ties_round_to_even(spark):
    cases = {
        "250": 2,
        "350": 4,
        "-250": -2,
        "250.000001": 3,
        "349.999999": 3,
        "-40": 0,
        "1650": 16,
    }
    assert evaluate(
        spark, money.to_units, map(Decimal, cases), money.VALUE_TYPE
    ) == list(cases.values())


@batches
@given(st.lists(st.decimals(-(10**18), 10**18, places=6), min_size=30))
def test_rounding_matches_exact_fractions(spark, values):
    assert evaluate(spark, money.to_units, values, money.VALUE_TYPE) == [
        units(value) for value in values
    ]


@pytest.mark.parametrize(
    ("mark", "shown"),
    [
        (" ", " "),
        (".", "."),
        ("$", "$"),
        (None, ""),
        ("", "'"),
        ("ab", "'"),
        ("7", "'"),
        ("ж", "'"),
    ],
)
def test_format_thousands_uses_valid_separator_or_default(spark, mark, shown):
    numbers = [0, 999, -1234567, 2**63 - 1]
    formatted = evaluate(
        spark, lambda column: money.format_thousands(column, mark), numbers, "long"
    )
    assert formatted == [f"{number:,}".replace(",", shown) for number in numbers]


def test_base36_dates_must_be_valid_in_given_year(spark):
    texts = ["5D", "cv", "2T", "2U", "05", "50", "D1", "_5", "5ı", "5"]
    leap_year_dates = evaluate(
        spark, lambda column: dates.parse_base36_date(column, 2024), texts, "string"
    )
    assert (
        leap_year_dates
        == [date(2024, 5, 13), date(2024, 12, 31), date(2024, 2, 29)] + [None] * 7
    )
    assert evaluate(
        spark, lambda column: dates.parse_base36_date(column, 2023), ["2T"], "string"
    ) == [None]


def test_formats_date_label_document_name_and_snapshot_name(spark):
    def build_labels(day):
        return F.array(
            dates.date_label(day),
            dates.document_name(day, "xml"),
            dates.snapshot_name(day),
        )

    assert evaluate(spark, build_labels, [date(2024, 9, 8)], "date") == [
        ["08.09.2024", "bank0908.xml", "bank20240908"]
    ]


def test_short_codes_parse_to_truncated_parts(spark):
    texts = ["01020304", "01020", "", None]
    parts = evaluate(
        spark,
        lambda column: F.array(*codes.parse_classification(column).values()),
        texts,
        "string",
    )
    assert parts == [["0102", "03", "04"], ["0102", "0", ""], ["", "", ""], [None] * 3]


def test_decodes_unsigned_little_endian_integers(spark):
    contents = [
        b".\xe2\0\0\0",
        b".\x01\x02\x03\x04",
        b".\xff\xff\xff\xff",
        b".\x01\0\0",
    ]
    numbers = evaluate(
        spark,
        lambda column: binary.decode_unsigned_le(column, 1, 4),
        contents,
        "binary",
    )
    assert numbers == [226, 0x04030201, 2**32 - 1, None]


@batches
@given(st.lists(st.text("&<>\"';#13amplt\r\n ж"), min_size=30))
def test_escape_unescape_round_trip(spark, texts):
    assert (
        evaluate(
            spark,
            lambda column: markup.unescape(markup.escape(column)),
            texts,
            "string",
        )
        == texts
    )


def test_windows_1251_encoding_matches_python_codec(spark):
    text = "".join(map(chr, range(0x3F, 0x2200))) + "🙂"
    (encoded,) = evaluate(
        spark,
        lambda column: markup.encode_cp1251(markup.escape_cp1251_xml(column)),
        [text],
        "string",
    )
    assert encoded == text.encode("cp1251", "xmlcharrefreplace")
