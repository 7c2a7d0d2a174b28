"""Tests for the keyword-based secret scan, checked against full-text regex search. All credentials here are fake."""

import base64
import random
import re
import zlib
from hashlib import sha256

from levybook.llm.secret_rules import BASE58, BASE62, BECH32, bech32_remainder
from levybook.llm.secret_scan import with_secrets
from tests.llm.texts import documents, generate_prose

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_scan(text):
    spans = [
        (kind, match.start(), match.end())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts):
    rows = with_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [[tuple(secret) for secret in row.secrets] for row in rows]


def encode_base_n(number, alphabet, num_digits):
    return "".join(
        alphabet[number // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(num_digits))
    )


def test_scan_matches_reference_on_random_keywords_and_values(spark):
    parts = [
        "token",
        "TOKEN=",
        "PassWd:",
        "password",
        "secret=",
        "ſecret=",
        "api_key",
        "ApiKey = '",
        "AKIA",
        "akia",
    ]
    parts += [
        "=",
        " ",
        '"',
        "é",
        "😀",
        "\n",
        "x",
        "0123456789abcdef",
        "deadbeef",
        "ABCDEF",
        "abc",
        "7" * 31,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    assert scan_texts(spark, texts) == [reference_scan(text) for text in texts]


def test_token_detection_requires_valid_checksum(spark):
    assert bech32_remainder("a", "2uel5l") == 1
    body = "MadeUpForTheTest" + "x" * 14
    data = "q" * 52
    key = bytes.fromhex("0488ade4") + bytes(74)
    age_checksum = encode_base_n(
        bech32_remainder("age-secret-key-", data + "q" * 6) ^ 1, BECH32, 6
    )
    tokens = {
        "crc_token": f"ghp_{body}{encode_base_n(zlib.crc32(body.encode()), BASE62, 6)}",
        "age_key": f"age-secret-key-1{data}{age_checksum}".upper(),
        "wallet_key": encode_base_n(
            int.from_bytes(key + sha256(sha256(key).digest()).digest()[:4]), BASE58, 111
        ),
        "web_token": base64.urlsafe_b64encode(b'{"typ":"x","alg":"HS25"}').decode()
        + ".eyJ4IjoxfQ."
        + "s" * 20,
    }
    assert scan_texts(spark, [f"é {token}!" for token in tokens.values()]) == [
        [(kind, 2, 2 + len(token))] for kind, token in tokens.items()
    ]
    assert scan_texts(
        spark, [f"{token[:17]}Z{token[18:]}" for token in tokens.values()]
    ) == [[]] * len(tokens)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        f"{generate_prose(1, 200_000)} {'f' * 100_000} token{' ' * 9000}= made-up-value",
        "token" * 50_000,
    ]
    assert scan_texts(spark, texts) == [reference_scan(text) for text in texts]
    df = documents(spark, [(None, "0" * 32)] * 2)
    rows = with_secrets(df.withColumn("secrets", df.text)).collect()
    assert [(row.start, row.secrets) for row in rows] == [
        ("extra", [("hex", 0, 32)])
    ] * 2
    assert scan_texts(spark, []) == []
