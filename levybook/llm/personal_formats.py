"""Detection patterns, validation and format-preserving rewriting for each type of PII.

Each rewriter maps a valid value to an integer, permutes that integer and formats the result like the
original. It returns None for text that matches the pattern but fails validation.
"""

import string
from collections.abc import Callable, Iterable
from datetime import date
from math import prod
from typing import NamedTuple

from levybook.llm.feistel import FeistelPermutation

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
# English month names.
_MONTHS = "January February March April May June July August September October November December".split()
# Substitution alphabets for an email's local part: digits, and Latin, accented and Cyrillic letters.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "абвгґдеёєжзиіїйклмнопрстуфхцчшщъыьэюя",
)


class PiiFormat(NamedTuple):
    pattern: str
    rewrite: Callable[[str, FeistelPermutation], str | None]


def _extract_digits(text: str) -> str:
    return "".join(char for char in text if char in string.digits)


def _fill_template(
    template: str, values: Iterable[str], placeholders: str = string.digits
) -> str:
    """Replace each character of ``template`` that is in ``placeholders`` with the next value."""
    value_iter = iter(values)
    return "".join(
        next(value_iter) if char in placeholders else char for char in template
    )


def _permute_characters(text: str, permute: FeistelPermutation, domain: str) -> str:
    """Permute the text as a mixed-radix number, preserving each character's alphabet and case."""
    slots = [
        (i, alphabet)
        for i, char in enumerate(text)
        for alphabet in _ALPHABETS
        if char.lower() in alphabet
    ]
    number = 0
    for i, alphabet in slots:
        number = number * len(alphabet) + alphabet.index(text[i].lower())
    number = permute(number, prod(len(alphabet) for _, alphabet in slots), domain)
    result = list(text)
    for i, alphabet in reversed(slots):
        number, digit = divmod(number, len(alphabet))
        result[i] = alphabet[digit].upper() if text[i].isupper() else alphabet[digit]
    return "".join(result)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is zero if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _permute_card_number(text: str, permute: FeistelPermutation) -> str:
    """Permute a card number, preserving its first digit (the industry identifier) and Luhn remainder."""
    digits = _extract_digits(text)
    payload = digits[0] + _permute_characters(
        digits[1:-1], permute, f"card {digits[0]}"
    )
    return _fill_template(
        text,
        payload + str((luhn_remainder(digits) - luhn_remainder(payload + "0")) % 10),
    )


def _rewrite_card(text: str, permute: FeistelPermutation) -> str | None:
    return (
        None
        if luhn_remainder(_extract_digits(text))
        else _permute_card_number(text, permute)
    )


def _rewrite_mistyped_card(text: str, permute: FeistelPermutation) -> str | None:
    return (
        _permute_card_number(text, permute)
        if luhn_remainder(_extract_digits(text))
        else None
    )


def iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country) + '00') % 97:02d}"


def _rewrite_iban(text: str, permute: FeistelPermutation) -> str | None:
    normalized = text.replace(" ", "")
    country = normalized[:2]
    check_digits = normalized[2:4]
    account = normalized[4:]
    if check_digits != iban_check_digits(country, account):
        return None
    account = _permute_characters(account, permute, f"iban {country}")
    return _fill_template(
        text,
        country + iban_check_digits(country, account) + account,
        string.digits + string.ascii_uppercase,
    )


def _rewrite_ssn(text: str, permute: FeistelPermutation) -> str | None:
    """Rewrite a valid SSN: the area is 001 to 899, excluding 666, and the group and serial are nonzero."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    number = permute(
        ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1,
        898 * 99 * 9999,
        "ssn",
    )
    area = number // (99 * 9999) + 1
    group = number // 9999 % 99 + 1
    serial = number % 9999 + 1
    return f"{area + (area >= 666):03d}-{group:02d}-{serial:04d}"


def _rewrite_phone(text: str, permute: FeistelPermutation) -> str | None:
    """Rewrite a phone number, preserving a North American +1 or the first two digits of other international numbers."""
    digits = _extract_digits(text)
    is_nanp = not text.startswith("+") or digits[0] == "1"
    if len(digits) not in ((10 + text.startswith("+"),) if is_nanp else range(8, 16)):
        return None
    prefix_length = len(digits) - 10 if is_nanp else 2
    return _fill_template(
        text,
        digits[:prefix_length]
        + _permute_characters(digits[prefix_length:], permute, "phone"),
    )


def _rewrite_ip_address(text: str, permute: FeistelPermutation) -> str | None:
    octets = text.split(".")
    if any(int(octet) > 255 or octet != str(int(octet)) for octet in octets):
        return None
    return ".".join(
        map(str, permute(int.from_bytes(map(int, octets)), 1 << 32, "ipv4").to_bytes(4))
    )


def _rewrite_email(text: str, permute: FeistelPermutation) -> str | None:
    local_part, host = text.split("@")
    return f"{_permute_characters(local_part, permute, f'email {host.lower()}')}@{host}"


def _permute_date(
    year: str, month: str | int, day: str, permute: FeistelPermutation
) -> date | None:
    try:
        day_offset = date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    return date.fromordinal(
        _FIRST_DAY + permute(day_offset, _LAST_DAY - _FIRST_DAY + 1, "date")
    )


def _rewrite_numeric_date(text: str, permute: FeistelPermutation) -> str | None:
    """Rewrite a numeric date with the year first or last.

    Year-last dates are parsed day-first, unless they use slashes and the first field is at most 12.
    """
    separator = next(char for char in text if not char.isdigit())
    parts = text.split(separator)
    field_order = (
        "ymd"
        if len(parts[0]) == 4
        else "mdy" if separator == "/" and int(parts[0]) <= 12 else "dmy"
    )
    fields = dict(zip(field_order, parts, strict=True))
    if (
        new_date := _permute_date(fields["y"], fields["m"], fields["d"], permute)
    ) is None:
        return None
    new_fields = {"y": new_date.year, "m": new_date.month, "d": new_date.day}
    return separator.join(
        str(new_fields[field]).zfill(min(map(len, parts))) for field in field_order
    )


def _rewrite_written_date(text: str, permute: FeistelPermutation) -> str | None:
    first, second, year = text.replace(",", "").split(" ")
    day, month = (first, second) if first.isdigit() else (second, first)
    if (
        new_date := _permute_date(year, _MONTHS.index(month) + 1, day, permute)
    ) is None:
        return None
    month = _MONTHS[new_date.month - 1]
    return (
        f"{new_date.day} {month} {new_date.year}"
        if first.isdigit()
        else f"{month} {new_date.day}, {new_date.year}"
    )


def _with_token_boundaries(pattern: str) -> str:
    """Wrap the pattern in lookarounds so that it does not match inside a longer word or number."""
    return rf"(?<![\w+])(?<![0-9][-./])(?:{pattern})(?![\w@]|[-./][0-9])"


_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = f"(?:{'|'.join(_MONTHS)})"
_NUMERIC_DATE_PATTERN = "|".join(
    f"{_YEAR}(?:[{separator}][0-9][0-9]?){{2}}|(?:[0-9][0-9]?[{separator}]){{2}}{_YEAR}"
    for separator in "-./"
)
_SIXTEEN_DIGIT_PATTERN = "[0-9]{16}|[0-9]{4}(?: [0-9]{4}){3}|[0-9]{4}(?:-[0-9]{4}){3}"
_NANP_PHONE_PATTERN = r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}|\+1(?:[ .-]?[0-9]){10}"
_INTERNATIONAL_PHONE_PATTERN = (
    r"\+[2-9][0-9]{0,2}(?: ?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){5,12}"
)

# Order matters: if several formats match at the same offset, the first that passes validation is used.
PII_FORMATS = {
    "email": PiiFormat(
        r"(?<![\w.%+-])[\w.%+-]{1,128}@[\w-]+(?:\.[\w-]+)+", _rewrite_email
    ),
    "iban": PiiFormat(
        _with_token_boundaries(
            "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        ),
        _rewrite_iban,
    ),
    "card": PiiFormat(
        _with_token_boundaries(
            f"[0-9]{{13,19}}|{_SIXTEEN_DIGIT_PATTERN}|[0-9]{{4}}[ -][0-9]{{6}}[ -][0-9]{{4,5}}"
        ),
        _rewrite_card,
    ),
    "mistyped_card": PiiFormat(
        _with_token_boundaries(_SIXTEEN_DIGIT_PATTERN), _rewrite_mistyped_card
    ),
    "social_security": PiiFormat(
        _with_token_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"), _rewrite_ssn
    ),
    "phone": PiiFormat(
        _with_token_boundaries(f"{_NANP_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}"),
        _rewrite_phone,
    ),
    "ip_address": PiiFormat(
        _with_token_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), _rewrite_ip_address
    ),
    "numeric_date": PiiFormat(
        _with_token_boundaries(_NUMERIC_DATE_PATTERN), _rewrite_numeric_date
    ),
    "written_date": PiiFormat(
        _with_token_boundaries(
            f"(?:[0-9][0-9]? {_MONTH}|{_MONTH} [0-9][0-9]?,) {_YEAR}"
        ),
        _rewrite_written_date,
    ),
}
