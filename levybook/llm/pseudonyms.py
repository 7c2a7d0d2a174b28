"""Format-preserving pseudonymization of PII.

A pseudonym depends only on the value and the key, and distinct values map to distinct pseudonyms. This
preserves referential integrity across documents, runs and machines without a lookup table or a shuffle.
"""

import re
from collections.abc import Collection

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.llm.arrays import iter_decoded_texts
from levybook.llm.feistel import FeistelPermutation
from levybook.llm.personal_formats import PII_FORMATS

# A 16-digit number that fails its checksum may not be a card number, so "mistyped_card" is opt-in.
VALIDATED_KINDS = tuple(kind for kind in PII_FORMATS if kind != "mistyped_card")

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "stop": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "pseudonyms": pa.list_(_SPAN_TYPE)})


def pseudonymize(
    documents: DataFrame,
    key: bytes,
    kinds: Collection[str] = VALIDATED_KINDS,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize the PII in ``text``, and add or replace ``pseudonyms``, the list of rewritten spans.

    Each span has a ``kind``, a ``start`` and an exclusive ``stop``, as code point offsets into the new text.
    Card numbers and IBANs keep a valid checksum. Dates map to valid dates from 1900 to 2099, consistently
    across formats. ``restore`` reverses a run with the same key, except for leading zeros in dates and for
    day-first dates with slashes.

    Null and empty texts are unchanged and get an empty list. Texts of any length are processed in full, and
    those without PII are unchanged. All rows, including duplicates, and all other columns are preserved.
    """
    if not kinds or not set(kinds) <= PII_FORMATS.keys():
        raise ValueError(f"kinds must be some of {', '.join(PII_FORMATS)}.")
    pseudonymizer = _Pseudonymizer(FeistelPermutation(key, restore), kinds)

    @F.arrow_udf(
        "text string, pseudonyms array<struct<kind string, start bigint, stop bigint>>"
    )
    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        candidate_texts = pc.if_else(
            pc.match_substring_regex(texts, "[0-9@]"), texts, None
        )
        return pa.array(
            map(pseudonymizer.rewrite, iter_decoded_texts(candidate_texts)),
            _RESULT_TYPE,
        )

    result = pseudonymize_batch("text")
    return documents.withColumns(
        {"text": F.coalesce(result["text"], "text"), "pseudonyms": result["pseudonyms"]}
    )


class _Pseudonymizer:
    def __init__(self, permutation: FeistelPermutation, kinds: Collection[str]):
        self._permutation = permutation
        self._formats = [
            (kind, re.compile(fmt.pattern), fmt.rewrite)
            for kind, fmt in PII_FORMATS.items()
            if kind in kinds
        ]
        self._any = re.compile(
            rf"(?<!\w)(?:{'|'.join(pattern.pattern for _, pattern, _ in self._formats)})"
        )

    def rewrite(self, text: str) -> tuple[str | None, list[tuple[str, int, int]]]:
        """Return the rewritten text (None if no PII is found) and the spans of its pseudonyms."""
        parts = []
        spans = []
        last_end = 0
        search_pos = 0
        length_delta = 0
        while candidate := self._any.search(text, search_pos):
            start = candidate.start()
            search_pos = start + 1
            for kind, pattern, rewrite in self._formats:
                if (match := pattern.match(text, start)) and (
                    pseudonym := rewrite(match[0], self._permutation)
                ):
                    parts += [text[last_end:start], pseudonym]
                    spans.append(
                        (
                            kind,
                            start + length_delta,
                            start + length_delta + len(pseudonym),
                        )
                    )
                    length_delta += len(pseudonym) - len(match[0])
                    last_end = search_pos = match.end()
                    break
        return "".join(parts) + text[last_end:] if spans else None, spans
