"""A three-stage secret scanner in which each stage filters out most of the text before the next.

An Aho-Corasick automaton finds the keywords of all rules in a single pass. A rule's regex runs only at
positions where one of its keywords starts, and its validator runs only on regex matches.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.llm.arrays import iter_decoded_texts
from levybook.llm.secret_rules import RULES, SecretRule

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "stop": pa.int64()})
)
_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)


def with_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add or replace ``secrets``, an array of each match's ``kind``, ``start`` and exclusive ``stop`` in code points.

    Matches are sorted by start, then by rule order. Within a kind, matches are leftmost and non-overlapping,
    and a match that fails validation is skipped entirely. Null and empty texts yield an empty array, and
    texts are never truncated. All rows, including duplicates, and all other columns are preserved.
    """

    @F.arrow_udf("array<struct<kind string, start bigint, stop bigint>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(rules)
        for texts in batches:
            yield pa.array(
                (
                    _find_secrets(text, automaton, rules)
                    for text in iter_decoded_texts(texts)
                ),
                _SPANS_TYPE,
            )

    return documents.withColumn("secrets", scan("text"))


def _normalize_text(text: str) -> str:
    """Map each code point to one lowercase ASCII character, replacing every hexadecimal digit with 0.

    This lets long hexadecimal strings, which have no fixed prefix, be matched by a keyword too.
    """
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


def _build_automaton(rules: Sequence[SecretRule]) -> ahocorasick.Automaton:
    rules_by_keyword = defaultdict(set)
    for rule_idx, rule in enumerate(rules):
        for keyword in rule.keywords:
            rules_by_keyword[_normalize_text(keyword)].add(rule_idx)
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in rules_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), rule_indices))
    automaton.make_automaton()
    return automaton


def _find_secrets(
    text: str, automaton: ahocorasick.Automaton, rules: Sequence[SecretRule]
) -> list[tuple[str, int, int]]:
    findings, resume_offsets = [], [0] * len(rules)
    for end_idx, (length, rule_indices) in automaton.iter(_normalize_text(text)):
        start = end_idx + 1 - length
        for rule_idx in rule_indices:
            if start >= resume_offsets[rule_idx] and (
                match := rules[rule_idx].pattern.match(text, start)
            ):
                resume_offsets[rule_idx] = match.end()
                if rules[rule_idx].valid(match):
                    findings.append((start, rule_idx, match.end()))
    return [
        (rules[rule_idx].kind, start, stop)
        for start, rule_idx, stop in sorted(findings)
    ]
