"""Byte-level BPE tokenization with a vocabulary that is loaded once on the driver and shipped to the executors."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from levybook.errors import ConfigurationError
from levybook.llm.arrays import flatten_bytes, slices_by_size, concat_ranges

DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that splits the text before BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in word length, so runs longer than this are encoded in chunks.
_MAX_RUN_LENGTH = 4096
_LONG_RUN_PATTERN = re.compile(rf"\S{{{_MAX_RUN_LENGTH}}}|\s{{{_MAX_RUN_LENGTH}}}")
# Lookup table of bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_BYTES_PER_BATCH = 1 << 17

Ranks = dict[bytes, int]


def read_ranks(path: str | None = None) -> Ranks:
    """Load the token-to-ID mapping from a ``.tiktoken`` file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("Give the path of a vocabulary, or set TOKENIZER_DIR.")
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def get_eos_id(ranks: Ranks) -> int:
    """Return the first ID after the vocabulary, used as both the end-of-document and padding token."""
    return max(ranks.values()) + 1


def build_encoding(ranks: Ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "corpus", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


class BatchEncoder:
    """Tokenizes a batch of texts, encoding each distinct word only once.

    Pre-tokenization always splits at the space before a word, so the token IDs match encoding each text separately.
    """

    def __init__(self, ranks: Ranks, dtype: np.dtype):
        self._encoding = build_encoding(ranks)
        self._dtype = dtype
        self._token_bytes = np.zeros(get_eos_id(ranks), np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text. Texts must be valid UTF-8, and nulls are treated as empty."""
        words, batch_offsets = zip(
            *(
                _split_words(texts[rows])
                for rows in slices_by_size(texts, _BYTES_PER_BATCH)
            ),
            strict=True,
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        if not len(dict_encoded):
            yield from [self._encode("")] * len(texts)
            return
        unique_words = dict_encoded.chunk(0).dictionary
        indices = pa.chunked_array(chunk.indices for chunk in dict_encoded.chunks)
        tokenized = [
            self._encode_words(unique_words[rows])
            for rows in slices_by_size(unique_words, _BYTES_PER_BATCH)
        ]
        token_ids, token_counts = map(np.concatenate, zip(*tokenized, strict=True))
        starts = np.cumsum(token_counts) - token_counts
        for text_offsets in batch_offsets:
            word_ids = indices[: text_offsets[-1]].to_numpy()
            indices = indices[text_offsets[-1] :]
            sizes = token_counts[word_ids]
            yield from np.split(
                token_ids[concat_ranges(starts[word_ids], sizes)],
                np.r_[0, np.cumsum(sizes)][text_offsets[1:-1]],
            )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all words and the token count of each word."""
        data, offsets = flatten_bytes(words)
        sizes = np.diff(offsets)
        second_bytes = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        # Space-prefixed words can be encoded as one string, then separated again using token byte lengths.
        can_concat = (
            (data[offsets[:-1]] == ord(" "))
            & _IS_WORD_START_BYTE[second_bytes]
            & (sizes < _MAX_RUN_LENGTH)
        )
        runs = np.split(data, offsets[:-1][~can_concat])
        token_ids = np.concatenate(
            [self._encode(run.tobytes().decode()) for run in runs]
        )
        return token_ids, np.diff(
            np.searchsorted(
                np.cumsum(self._token_bytes[token_ids]), offsets, side="right"
            )
        )

    def _encode(self, text: str) -> np.ndarray:
        chunks = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _split_long_runs(text)
        ]
        return np.concatenate([np.empty(0, np.uint32), *chunks]).astype(self._dtype)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that precedes a word. Return the words and the text boundaries as word offsets."""
    data, offsets = flatten_bytes(texts)
    boundaries = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    boundaries[spaces[_IS_WORD_START_BYTE[data[1:][spaces]]]] = boundaries[offsets] = (
        True
    )
    boundaries = np.flatnonzero(boundaries)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, offsets)


def _split_long_runs(text: str) -> Iterator[str]:
    """Yield chunks of the text, splitting only in whitespace or non-whitespace runs of at least ``_MAX_RUN_LENGTH``."""
    start = 0
    for offset in range(0, len(text) - _MAX_RUN_LENGTH, _MAX_RUN_LENGTH):
        if _LONG_RUN_PATTERN.match(text, offset):
            yield text[start : offset + _MAX_RUN_LENGTH]
            start = offset + _MAX_RUN_LENGTH
    if text:
        yield text[start:]
