"""Secret detection rules: the prefix keywords, regex pattern and validator for each kind of secret."""

import base64
import json
import re
import string
import zlib
from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

# The Base62, Base58 and Bech32 alphabets, and the generator of the Bech32 checksum.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


class SecretRule(NamedTuple):
    """A detection rule. Every match of ``pattern`` that passes ``valid`` must start with one of the ``keywords``.

    Keyword matching is case-insensitive and treats all hexadecimal digits as equivalent.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    valid: Callable[[re.Match[str]], bool]


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def _has_valid_crc32(found: re.Match[str]) -> bool:
    return _decode_base_n(found["check"], BASE62) == zlib.crc32(found["body"].encode())


def _has_valid_base58_checksum(found: re.Match[str]) -> bool:
    """Check that the last four bytes equal the first four bytes of the payload's double SHA-256 (Base58Check)."""
    decoded = _decode_base_n(found[0], BASE58).to_bytes(82)
    return sha256(sha256(decoded[:-4]).digest()).digest()[:4] == decoded[-4:]


def bech32_remainder(prefix: str, data: str) -> int:
    """Compute the Bech32 polymod, which is 1 for a lowercase string with a valid checksum."""
    remainder, prefix_bytes = 1, prefix.encode()
    for value in [
        *(byte >> 5 for byte in prefix_bytes),
        0,
        *(byte & 31 for byte in prefix_bytes),
        *map(BECH32.index, data),
    ]:
        top_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (top_bits >> bit & 1)
    return remainder


def _has_jwt_alg_header(found: re.Match[str]) -> bool:
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(found["header"] + "=="))
    except (ValueError, RecursionError):
        return False


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        lambda found: len(found[2]) >= 8,
    ),
    SecretRule(
        "access",
        ("AKIA",),
        re.compile("AKIA[A-Z0-9]+"),
        lambda found: len(found[0]) >= 16,
    ),
    SecretRule(
        "hex", ("0" * 32,), re.compile("[0-9a-f]+"), lambda found: len(found[0]) >= 32
    ),
)

RULES = (
    *BASE_RULES,
    SecretRule(
        "crc_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(
            r"(?a)\b(?:gh[pousr]|npm)_(?P<body>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})\b"
        ),
        _has_valid_crc32,
    ),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        re.compile(rf"(?a)(AGE-SECRET-KEY-)1([{BECH32.upper()}]{{58}})\b"),
        lambda found: bech32_remainder(found[1].lower(), found[2].lower()) == 1,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        re.compile(rf"(?a)\b[xyz]prv[{BASE58}]{{107}}\b"),
        _has_valid_base58_checksum,
    ),
    SecretRule(
        "web_token",
        ("eyJ",),
        re.compile(r"(?a)(?<![\w-])(?P<header>eyJ[\w-]++)\.eyJ[\w-]++\.[\w-]{16,}"),
        _has_jwt_alg_header,
    ),
)
