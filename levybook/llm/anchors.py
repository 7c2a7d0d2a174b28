"""Minimizers: a key per byte window that is shared by identical windows and by most adjacent ones."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from levybook.llm.arrays import GOLDEN_RATIO_64, flatten_bytes, mix_hash64

_WINDOWS_PER_BATCH = 1 << 15
_MAX_PERIODS_PER_RUN = 64


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. Each covers the windows starting in ``[start, stop)`` of text ``row``."""

    row: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def find_anchor_runs(
    texts: pa.Array, window_size: int, num_kmers: int
) -> Iterator[AnchorRuns]:
    """Group all windows of ``window_size`` bytes into consecutive runs by anchor (minimizer).

    A window contains ``num_kmers`` substrings of ``window_size - num_kmers + 1`` bytes, and its anchor is
    the minimum of their hashes. ``occurrences`` is greater than one where periodic text repeats the anchor.
    """
    data, offsets = flatten_bytes(texts)
    position_mask = np.uint64(
        (1 << (_WINDOWS_PER_BATCH + window_size).bit_length()) - 1
    )
    # Split runs at the start of each text and where its windows begin to extend past its end.
    boundaries = np.sort(np.r_[offsets, offsets - window_size + 1])
    for batch_start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _rolling_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            window_size - num_kmers + 1,
        )
        minimizers = _rolling_minimum(
            hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64), num_kmers
        )
        is_run_start = np.r_[True, minimizers[1:] != minimizers[:-1]]
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [batch_start, batch_start + len(is_run_start)]
                    )
                )
            ]
            - batch_start
        ] = True
        start = np.flatnonzero(is_run_start)
        anchor = hashes[minimizers[start] & position_mask].view(np.int64)
        start, stop = (
            batch_start + start,
            batch_start + np.r_[start[1:], len(is_run_start)],
        )
        row = np.searchsorted(offsets, start, side="right") - 1
        in_bounds = start + window_size <= offsets[row + 1]
        if in_bounds.any():
            row = row[in_bounds]
            yield _merge_periodic_runs(
                row,
                start[in_bounds] - offsets[row],
                stop[in_bounds] - offsets[row],
                anchor[in_bounds],
            )


def _merge_periodic_runs(
    row: np.ndarray, start: np.ndarray, stop: np.ndarray, anchor: np.ndarray
) -> AnchorRuns:
    """Merge adjacent runs with the same anchor, in fixed-size groups so that periodic text yields identical runs."""
    position = np.arange(len(row))
    is_new_anchor = np.r_[True, (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])]
    group_starts = np.flatnonzero(
        (position - np.maximum.accumulate(position * is_new_anchor))
        % _MAX_PERIODS_PER_RUN
        == 0
    )
    counts = np.diff(group_starts, append=len(row))
    return AnchorRuns(
        row[group_starts],
        start[group_starts],
        stop[group_starts + counts - 1],
        anchor[group_starts],
        counts,
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to ``width``, at most doubling it each time."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = (data + np.uint64(1)) * GOLDEN_RATIO_64
    for step, factor in zip(
        _doubling_steps(width),
        mix_hash64(np.arange(32, dtype=np.uint64)) | 1,
        strict=False,
    ):
        combined_hashes = hashes[:-step] * factor
        combined_hashes += hashes[step:]
        hashes = combined_hashes
    return hashes


def _rolling_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values
