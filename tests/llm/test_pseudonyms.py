"""Tests that pseudonymization preserves format, validity and referential integrity. All PII here is synthetic."""

import re
from datetime import date, datetime

import pytest

from levybook.llm.feistel import FeistelPermutation
from levybook.llm.personal_formats import PII_FORMATS, iban_check_digits, luhn_remainder
from levybook.llm.pseudonyms import pseudonymize
from tests.llm.texts import documents, generate_prose

KEY = b"made up for the test"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82WEST12345698765432": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "078-05-1120": "social_security",
    "+1 (017) 555-0113": "phone",
    "017-555-0113": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.7": "ip_address",
    "Zoé.34@mail.example.com": "email",
    "2024-02-29": "numeric_date",
    "29.02.2024": "numeric_date",
    "02/29/2024": "numeric_date",
    "February 29, 2024": "written_date",
    "29 February 2024": "written_date",
}
PII_NEAR_MISSES = "4111111111111112 GB83WEST12345698765432 666-05-1120 256.1.1.1 1.2.3.4.5 2023-02-29 x4111111111111111"


def pseudonymize_texts(spark, texts, key=KEY, **options):
    return (
        pseudonymize(documents(spark, enumerate(texts)), key, **options)
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def pseudonym(spark):
    rows = pseudonymize_texts(
        spark, [f"é 😀 {value}, then {value}." for value in PII_SAMPLES]
    )
    for row, kind in zip(rows, PII_SAMPLES.values(), strict=True):
        first, second = (row.text[span.start : span.stop] for span in row.pseudonyms)
        assert row.text == f"é 😀 {first}, then {first}." and first == second
        assert {span.kind for span in row.pseudonyms} == {kind}
    return {
        value: row.text[4 : row.pseudonyms[0].stop]
        for value, row in zip(PII_SAMPLES, rows, strict=True)
    }


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_permutation_has_no_fixed_points_and_is_invertible(size):
    permuted = [FeistelPermutation(KEY)(value, size, "test") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(output != value for value, output in enumerate(permuted))
    assert [
        FeistelPermutation(KEY, inverse=True)(output, size, "test")
        for output in permuted
    ] == list(range(size))


def test_pseudonyms_change_values_but_preserve_format_and_checksums(pseudonym):
    for value, kind in PII_SAMPLES.items():
        assert pseudonym[value] != value and re.fullmatch(
            PII_FORMATS[kind].pattern, pseudonym[value]
        )
        if kind not in ("ip_address", "written_date"):
            assert re.sub(r"\w", "x", pseudonym[value]) == re.sub(r"\w", "x", value)
    iban = pseudonym["GB82WEST12345698765432"]
    assert (
        luhn_remainder(pseudonym["4111111111111111"]) == 0
        and iban_check_digits("GB", iban[4:]) == iban[2:4]
    )


def test_pseudonyms_are_consistent_across_formats(pseudonym):
    assert (
        pseudonym["4111 1111 1111 1111"].replace(" ", "")
        == pseudonym["4111111111111111"]
    )
    assert pseudonym["+1 (017) 555-0113"][-8:] == pseudonym["017-555-0113"][-8:]
    day = date.fromisoformat(pseudonym["2024-02-29"])
    assert (pseudonym["29.02.2024"], pseudonym["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert datetime.strptime(pseudonym["February 29, 2024"], "%B %d, %Y").date() == day


def test_restore_requires_same_key(spark, pseudonym):
    assert [
        row.text for row in pseudonymize_texts(spark, pseudonym.values(), restore=True)
    ] == list(PII_SAMPLES)
    assert (
        not {
            row.text
            for row in pseudonymize_texts(
                spark, pseudonym.values(), b"other", restore=True
            )
        }
        & PII_SAMPLES.keys()
    )


def test_invalid_values_are_unchanged_unless_mistyped_cards_are_enabled(spark):
    assert pseudonymize_texts(spark, [PII_NEAR_MISSES])[0].text == PII_NEAR_MISSES
    card, rest = pseudonymize_texts(spark, [PII_NEAR_MISSES], kinds=PII_FORMATS)[
        0
    ].text.split(" ", 1)
    assert (
        card not in PII_NEAR_MISSES
        and luhn_remainder(card) == 1
        and PII_NEAR_MISSES.endswith(rest)
    )


def test_handles_edge_case_rows(spark, pseudonym):
    long_text = f"{generate_prose(1, 100_000)} {'7' * 50_000} {'a.' * 50_000} "
    df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, long_text + "192.0.2.7"),
            (3, "192.0.2.7"),
            (3, "192.0.2.7"),
        ],
    )
    rows = (
        pseudonymize(df.withColumn("pseudonyms", df.text), KEY)
        .orderBy("doc_id")
        .collect()
    )
    address = pseudonym["192.0.2.7"]
    assert [row.text for row in rows] == [
        long_text + address,
        None,
        "",
        address,
        address,
    ]
    assert [(len(row.pseudonyms), row.start) for row in rows] == [
        (n, "extra") for n in (1, 0, 0, 1, 1)
    ]
    assert pseudonymize_texts(spark, []) == []
