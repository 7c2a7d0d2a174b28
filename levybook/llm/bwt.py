"""Find repeated fixed-length substrings in a block of bytes using the Burrows-Wheeler transform (BWT).

The interval expansion follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common
prefix array based on the Burrows-Wheeler transform" (2013), and stops at the target length.
"""

import numpy as np

from levybook.llm.arrays import concat_ranges


def build_cyclic_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array of ``data``, sorted by at least the first ``depth`` bytes."""
    ranks = data.astype(np.uint64)
    max_rank = 255
    prefix_length = 1
    while True:
        bits_per_rank = max(max_rank, 1).bit_length()
        ranks_per_key = min(64 // bits_per_rank, 8)
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= bits_per_rank
            keys |= np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        keys = keys[order]
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
        max_rank = int(ranks[order[-1]])


def bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted rotation and the next, capped at ``limit``.

    Rotations with a common prefix form an interval. Extending the intervals backwards one byte at a time,
    breadth first, visits their end positions in order of increasing LCP. Only intervals with an unvisited
    end are extended further. Ends that are never visited have an LCP of at least ``limit``.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[byte_order] = np.arange(size)

    # Repeated text produces long runs of the same byte, so intervals are scanned run by run.
    is_run_start = np.r_[True, bwt[1:] != bwt[:-1]]
    run_ids = np.cumsum(is_run_start) - 1
    run_start = np.flatnonzero(is_run_start)
    run_last = np.r_[run_start[1:], size] - 1
    prev_run, next_run = _find_equal_neighbours(bwt[run_start])

    lcp = np.full(size, limit, np.int32)
    lcp[-1] = 0
    first, last = np.array([0]), np.array([size - 1])
    for length in range(limit):
        first_run = run_ids[first]
        last_run = run_ids[last]
        counts = last_run - first_run + 1
        runs = concat_ranges(first_run, counts)
        interval_ids = np.repeat(np.arange(len(first)), counts)
        # Each byte's first and last occurrences in an interval map to the bounds of the extended interval.
        first_occurrences = np.flatnonzero(prev_run[runs] < first_run[interval_ids])
        last_occurrences = np.flatnonzero(next_run[runs] > last_run[interval_ids])
        # Intervals for the same prefix length are disjoint, so sorting pairs up their bounds.
        first = np.sort(
            lf_mapping[
                np.maximum(
                    run_start[runs[first_occurrences]],
                    first[interval_ids[first_occurrences]],
                )
            ]
        )
        last = np.sort(
            lf_mapping[
                np.minimum(
                    run_last[runs[last_occurrences]],
                    last[interval_ids[last_occurrences]],
                )
            ]
        )
        is_unvisited = lcp[last] == limit
        first = first[is_unvisited]
        last = last[is_unvisited]
        if not len(last):
            break
        lcp[last] = length
    return lcp


def _find_equal_neighbours(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each value's previous and next occurrence, or -1 and ``len(values)`` if there is none."""
    order = np.argsort(values, kind="stable")
    is_equal = values[order[1:]] == values[order[:-1]]
    earlier = order[:-1][is_equal]
    later = order[1:][is_equal]
    prev_index = np.full(len(values), -1)
    next_index = np.full(len(values), len(values))
    prev_index[later], next_index[earlier] = earlier, later
    return prev_index, next_index


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose next ``length`` bytes lie within one text and occur more than once.

    ``offsets`` splits ``data`` into texts, and ``copy_counts`` gives the number of identical texts each represents.
    """
    suffix_array = build_cyclic_suffix_array(data, length)
    differs_from_next = bounded_lcp(data[suffix_array - 1], length) < length
    substring_ids = np.cumsum(differs_from_next) - differs_from_next
    text_lengths = np.diff(offsets)
    in_bounds = np.arange(length, len(data) + length) <= np.repeat(
        offsets[1:], text_lengths
    )
    occurrences = np.bincount(
        substring_ids,
        weights=(np.repeat(copy_counts, text_lengths) * in_bounds)[suffix_array],
    )
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = (occurrences > 1)[substring_ids]
    return is_repeated & in_bounds
