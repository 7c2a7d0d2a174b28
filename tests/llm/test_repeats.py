"""Tests for exact substring deduplication, checked against brute-force sliding window counts."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from levybook.llm import bwt
from levybook.llm.anchors import find_anchor_runs
from levybook.llm.repeats import remove_repeats
from tests.llm.texts import documents, replace_random_words, generate_prose

small_alphabet_bytes = st.text("abc", min_size=1, max_size=60).map(str.encode)


def sliding_windows(text, length):
    return [text[offset : offset + length] for offset in range(len(text) - length + 1)]


def brute_force_repeats(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window for _, text in texts for window in sliding_windows(text, length)
    )
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for offset, window in enumerate(sliding_windows(text, length)):
            if counts[window] > 1:
                duplicate_mask[offset : offset + length] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), tuple(map(tuple, spans)), np.frombuffer(
            text, np.uint8
        )[~duplicate_mask].tobytes()


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_repeats(documents(spark, rows), length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in actual
    ]
    assert Counter(actual) == Counter(brute_force_repeats(rows, length))


@given(small_alphabet_bytes, st.integers(1, 12))
def test_bounded_lcp_matches_common_prefix_lengths_up_to_limit(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = bwt.build_cyclic_suffix_array(data, limit)
    rotations = [
        (text * (limit + 1))[offset : offset + limit] for offset in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip(rotations, rotations[1:], strict=False)
    ]
    assert bwt.bounded_lcp(data[suffix_array - 1], limit).tolist() == [*expected, 0]


@given(st.lists(small_alphabet_bytes, max_size=5), st.integers(1, 9), st.integers(1, 9))
def test_anchor_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, length, num_candidates
):
    seen, anchors = [], {}
    for runs in find_anchor_runs(
        pa.array(texts, pa.binary()), length, min(num_candidates, length)
    ):
        for row, start, stop, anchor, _ in zip(*runs, strict=True):
            seen += [(row, offset) for offset in range(start, stop)]
            assert all(
                anchors.setdefault(texts[row][offset : offset + length], anchor)
                == anchor
                for offset in range(start, stop)
            )
    assert seen == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - length + 1)
    ]


def test_handles_duplicates_shared_passages_and_edge_case_rows(spark):
    article = generate_prose(1, 400)
    passage = generate_prose(2, 60)
    ascii_text = generate_prose(3, 80).encode("ascii", "ignore").decode()
    texts = [
        article,
        article,
        replace_random_words(article, 4, 1),
        f"{generate_prose(4, 50)} {passage}",
        f"{passage} {generate_prose(5, 50)}",
    ]
    texts += [
        f"<{ascii_text[:200]}>",
        f"[{ascii_text[:200]}]",
        f"<{ascii_text[200:399]}>",
        f"[{ascii_text[200:399]}]",
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab " * 3000,
        "short",
        "short",
        "",
        None,
        f"é{ascii_text[:205][::-1]}é",
    ]
    texts += [
        f"©{ascii_text[:205][::-1]}è",
        f"{generate_prose(6, 30_000)} {passage} {generate_prose(7, 45)} {generate_prose(8, 900)} {generate_prose(7, 45)}",
    ]
    # These two halves would only count as a duplicate if windows crossed document boundaries.
    texts += [
        generate_prose(9, 50),
        generate_prose(9, 50)[:150],
        generate_prose(9, 50)[150:],
    ]
    rows = [
        *enumerate(texts),
        (None, generate_prose(10, 70)),
        (None, passage),
        (0, generate_prose(11, 70)),
        *[(99, generate_prose(12, 70))] * 2,
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_splitting_oversized_buckets_into_single_windows_preserves_result(spark):
    passage = generate_prose(1, 12)
    article = generate_prose(2, 60)
    texts = [
        f"{generate_prose(seed, 8)} {passage} {generate_prose(-seed, 8)[::-1]}"
        for seed in range(10, 200)
    ]
    texts += [replace_random_words(article, 1, seed) for seed in range(100)] + [
        "ha " * size for size in range(10, 400, 9)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 40, block_bytes=700)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "tiny")]])
def test_handles_empty_input_and_short_texts(spark, rows):
    assert_matches_brute_force(spark, rows, 200)
