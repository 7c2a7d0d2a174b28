"""Pigeonhole filter for the Jaccard similarity join: shingling, segment signatures and probe allocation.

For two sets with Jaccard similarity at least ``t``, the symmetric difference is at most ``(1 - t) / (1 + t)`` of
their combined size. The shingle universe is partitioned into segments. A segment in which the sets differ implies
at least one difference, or two if deleting a single shingle from either set does not make them equal. A pair is
pruned once this lower bound exceeds what the threshold allows. See Deng, Li, Wen and Feng, "An efficient partition
based method for exact set similarity joins" (2015).
"""

from bisect import bisect_right
from fractions import Fraction
from math import ceil

import numpy as np
import xxhash

from levybook.llm.arrays import GOLDEN_RATIO_64, mix_hash64

_MAX_SET_SIZE = 1 << 31


def words_of(content: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return content.lower().split()


def shingle_hashes(content: bytes, width: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes. A non-empty text under ``width`` words yields one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words_of(content)), np.uint64
    )
    width = max(min(width, len(word_hashes)), 1)
    num_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:num_shingles]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(mix_hash64(hashes))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


class SizeBands:
    """Ranges of set sizes, each with its own segment partitioning. A pair is compared in its smaller set's band."""

    def __init__(self, threshold: float):
        if not 0.5 < threshold <= 1:
            raise ValueError("threshold must be above 0.5 and at most 1.")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self.shared, self.union = ratio.as_integer_ratio()
        self.starts = [1]
        while self.starts[-1] <= _MAX_SET_SIZE:
            self.starts.append(ceil(self.starts[-1] * max(ratio**-2, Fraction(4, 3))))

    def of(self, size: int) -> range:
        """Return the bands that a set of this size must probe. The last is its own band, where it is indexed."""
        min_match_size = -(-size * self.shared // self.union)
        return range(
            bisect_right(self.starts, min_match_size) - 1,
            bisect_right(self.starts, size),
        )

    def largest(self, band: int) -> int:
        return self.starts[band + 1] - 1

    def largest_partner(self, size: int) -> int:
        return size * self.union // self.shared

    def too_many(self, size: int, other_size: int) -> int:
        """Return the minimum number of differences that puts sets of these sizes below the similarity threshold."""
        return (size + other_size) * (self.union - self.shared) // (
            self.union + self.shared
        ) + 1

    def segments(self, band: int) -> int:
        """Return a segment count sufficient for any pair in the band, with headroom to skip frequent segments."""
        min_segments = self.too_many(
            self.largest(band), self.largest_partner(self.largest(band))
        )
        return min_segments + min_segments // 16 + 2

    def signatures(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set's signature for each segment, and the segment ID of each sorted shingle.

        Signatures are additive hashes, so subtracting a shingle gives the signature of the segment without it.
        """
        num_segments = self.segments(band)
        segment_ids = (((shingles >> 32) * np.uint64(num_segments)) >> 32).astype(
            np.int64
        )
        segment_hashes = mix_hash64(
            np.arange(band << 32, (band << 32) + num_segments, dtype=np.uint64)
        )
        np.add.at(segment_hashes, segment_ids, shingles)
        return segment_hashes, segment_ids


def allocate_differences(
    exact_match_cost: np.ndarray, near_match_cost: np.ndarray, num_differences: int
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 differences to each segment, totaling ``num_differences`` at a low probe cost.

    A segment's first difference costs the number of sets that match it exactly. Its second costs the number
    of sets that are one deletion away.
    """
    # Average the two costs when the second is lower, so a cheap second step can offset an expensive first one.
    mean_cost = (exact_match_cost + near_match_cost) / 2
    step_costs = np.column_stack(
        [
            np.minimum(exact_match_cost, mean_cost),
            np.maximum(near_match_cost, mean_cost),
        ]
    )
    cheapest_steps = np.argsort(step_costs.ravel(), kind="stable")[:num_differences]
    return np.bincount(cheapest_steps // 2, minlength=len(exact_match_cost))
