"""Tests that sequence packing is lossless and matches a naive best-fit-decreasing implementation."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from levybook.llm.best_fit import best_fit_decreasing
from levybook.llm.packing import select_id_dtype, pack_sequences, write_matrices
from levybook.llm.tokenizer import BatchEncoder, build_encoding, get_eos_id, read_ranks
from tests.llm.texts import documents, generate_prose

SEQUENCE_LENGTH = 64
TEXTS = [
    None,
    "",
    " \n\n",
    "<|endoftext|> 😀",
    " a" * 63,
    " a" * 64,
    generate_prose(0, 5000),
    "x" * 100_000,
]
ROWS = [
    *enumerate(TEXTS + [generate_prose(seed, seed % 17) for seed in range(300)]),
    (None, "no id"),
    *[(3, "again")] * 3,
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def packed(spark, ranks):
    return pack_sequences(
        documents(spark, ROWS), ranks, SEQUENCE_LENGTH, shard_bytes=8000
    )


def unpack_sequences(sequences, ranks):
    """Reassemble packed sequences into a (doc_id, token IDs) pair for each document."""
    pieces_by_doc = defaultdict(dict)
    for row in sequences:
        segments = np.split(np.frombuffer(row.input_ids, "<u2"), row.cu_seqlens[1:])
        assert set(segments.pop().tolist()) <= {get_eos_id(ranks)}
        for *doc_key, piece_no, ids in zip(
            row.doc_ids, row.row_nos, row.piece_nos, segments, strict=True
        ):
            pieces_by_doc[tuple(doc_key)][piece_no] = ids
    return [
        (key[0], np.concatenate([pieces[i] for i in range(len(pieces))]).tolist())
        for key, pieces in pieces_by_doc.items()
    ]


@given(st.lists(st.integers(1, 16)), st.integers(16, 33))
def test_best_fit_decreasing_matches_linear_scan(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert sorted(
        sum(sizes[item] for item in bin_items) for bin_items in bins
    ) == sorted(loads)


@pytest.fixture(scope="module")
def encoders(ranks):
    return BatchEncoder(ranks, np.dtype("<u2")), build_encoding(ranks)


@given(
    st.lists(
        st.none() | st.text("  \n\t\x1c\x85\xa0\u2003\u3000's1.é©—あ😀ab"), min_size=1
    )
)
def test_batch_encoding_matches_per_text_encoding(encoders, texts):
    batch_encoder, reference_encoder = encoders
    actual = [ids.tolist() for ids in batch_encoder(pa.array(texts, pa.string()))]
    assert actual == [reference_encoder.encode_ordinary(text or "") for text in texts]


def test_packing_round_trips_every_text(packed, ranks):
    encoding = build_encoding(ranks)
    unpacked = unpack_sequences(packed.collect(), ranks)
    assert all(ids.index(get_eos_id(ranks)) == len(ids) - 1 for _, ids in unpacked)
    assert Counter(
        (doc_id, encoding.decode(ids[:-1])) for doc_id, ids in unpacked
    ) == Counter((doc_id, text or "") for doc_id, text in ROWS)
    assert dict(unpacked)[6][:-1] == encoding.encode_ordinary(TEXTS[6])


def test_position_ids_reset_and_only_oversized_documents_are_split(packed):
    rows = packed.collect()
    for row in rows:
        sizes = np.diff([*row.cu_seqlens, SEQUENCE_LENGTH])
        assert np.frombuffer(row.position_ids, "<u2").tolist() == [
            pos for size in sizes for pos in range(size)
        ]
        assert (row.cu_seqlens[0], row.cu_seqlens[-1], len(row.input_ids)) == (
            0,
            row.n_tokens,
            2 * SEQUENCE_LENGTH,
        )
    piece_counts = Counter(doc_id for row in rows for doc_id in row.doc_ids)
    assert (piece_counts[4], piece_counts[5]) == (1, 2)
    assert sum(row.n_tokens for row in rows) > 0.98 * SEQUENCE_LENGTH * len(rows)
    assert len({row.shard for row in rows}) > 3 and len(
        {(row.shard, row.sequence) for row in rows}
    ) == len(rows)


def test_written_matrices_match_packed_sequences(packed, ranks, out):
    manifest = (
        write_matrices(packed, out, select_id_dtype(ranks, SEQUENCE_LENGTH))
        .orderBy("shard")
        .collect()
    )
    rows = packed.orderBy("shard", "sequence").collect()
    shards = [np.load(shard.path) for shard in manifest]
    for column in ("input_ids", "position_ids"):
        assert b"".join(shard[column].tobytes() for shard in shards) == b"".join(
            row[column] for row in rows
        )
    assert [shard["input_ids"].shape for shard in shards] == [
        (shard.sequences, SEQUENCE_LENGTH) for shard in manifest
    ]
    boundaries = {
        row.sequence * SEQUENCE_LENGTH + end
        for row in rows
        if row.shard == 0
        for end in [*row.cu_seqlens, SEQUENCE_LENGTH]
    }
    assert shards[0]["cu_seqlens"].tolist() == sorted(boundaries)


def test_large_vocabulary_uses_wider_id_dtype(spark):
    large_ranks = {bytes([byte]): 70_000 + byte for byte in range(256)}
    (row,) = pack_sequences(documents(spark, [(1, "A")]), large_ranks, 3).collect()
    assert np.frombuffer(row.input_ids, select_id_dtype(large_ranks, 3)).tolist() == [
        70_065,
        70_256,
        70_256,
    ]


def test_empty_input_returns_no_sequences(spark, ranks):
    assert pack_sequences(documents(spark, []), ranks).collect() == []
