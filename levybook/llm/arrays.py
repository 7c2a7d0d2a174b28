"""Arrow and NumPy helpers for code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    values = values + GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and the positions at which values begin and end. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    edges = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def slices_by_size(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive ranges of rows, of about equal bytes, whose texts begin within ``size`` bytes of each other."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    even = lengths.sum() // (lengths.sum() // size + 1) + 1
    _, firsts, counts = np.unique(
        (np.cumsum(lengths) - lengths) // even, return_index=True, return_counts=True
    )
    return map(slice, firsts.tolist(), (firsts + counts).tolist())


def iter_decoded_texts(texts: pa.Array) -> Iterator[str]:
    """The texts one at a time. Null is empty, and bytes that are not UTF-8 become replacement characters."""
    for content in texts.cast(pa.large_binary()):
        yield (content.as_py() or b"").decode(errors="replace")
