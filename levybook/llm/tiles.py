"""Exact verification of similarity join candidates, batched into bounded-size tiles rather than pair by pair.

Each set has ``probes`` and ``postings`` keys. Two sets are a candidate pair if one probes a key that the other
posts. Sets likely to be compared share a ``group``, and large groups are salted into several blocks. A tile is
a single block or a pair of blocks that share a key. Pairs are only enumerated inside the task that verifies a tile.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.llm.scratch import Materializer
from levybook.llm.segments import SizeBands, words_of
from levybook.runtime import prepare_lookup

_SETS_PER_BLOCK = 1024


def colocate_sets(plans: DataFrame, materialize: Materializer) -> DataFrame:
    """Reassign each set to the ``group`` of the sets probing its hottest key, and drop postings that are never probed.

    A frequently probed set left in its own group would replicate every set that probes it into an extra tile.
    """
    probes = plans.select(
        "set_no",
        "size",
        "group",
        F.explode("probes").alias("key"),
        F.lit(True).alias("probing"),
    )
    postings = plans.select(
        "set_no", "size", "group", F.explode("postings"), F.lit(False)
    )
    key_stats = materialize(
        probes.groupBy("key").agg(
            (-F.count("*")).alias("quiet"), F.min("group").alias("group")
        )
    )
    return (
        probes.union(postings)
        .drop("group")
        .join(key_stats, "key")
        .groupBy("set_no", "size")
        .agg(
            F.min(F.struct("quiet", "group"))["group"].alias("group"),
            F.collect_list(F.when(F.col("probing"), F.col("key"))).alias("probes"),
            F.collect_list(F.when(~F.col("probing"), F.col("key"))).alias("postings"),
            F.lit(False).alias("linked"),
        )
    )


def find_oversized_groups(sets: DataFrame, shingles_per_block: int) -> DataFrame:
    """Return each ``group`` that does not fit in one block, with the number of ``salts`` it needs."""
    weight = F.sum(F.greatest("size", F.lit(shingles_per_block // _SETS_PER_BLOCK)))
    return prepare_lookup(
        sets.groupBy("group")
        .agg(F.ceil(weight / shingles_per_block).alias("salts"))
        .filter("salts > 1")
    )


def assign_blocks(sets: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Add each set's ``block``, using its group's ``salts`` from :func:`find_oversized_groups`."""
    joined = sets.join(salt_counts, "group", "left").fillna({"salts": 1})
    return joined.withColumn(
        "block", _block_id(F.col("group"), F.pmod(F.xxhash64("set_no"), "salts"))
    )


def build_spanning_tree_tiles(salt_counts: DataFrame) -> DataFrame:
    """Pair each block of a salted group with itself and its binary-tree parent, enough to connect close duplicates."""
    blocks = salt_counts.select(
        "group", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
    )
    block, parent = (
        _block_id(F.col("group"), salt)
        for salt in (F.col("salt"), F.shiftright("salt", 1))
    )
    tile = F.explode(
        F.array_distinct(F.array(_tile_key(block, block), _tile_key(block, parent)))
    )
    return blocks.select(
        tile.alias("tile"), F.lit(None).cast("array<bigint>").alias("keys")
    )


def build_candidate_tiles(sets: DataFrame) -> DataFrame:
    """Return each tile with candidate pairs and their join ``keys``, skipping pairs within a ``linked`` group."""
    probes = sets.select(
        F.explode("probes").alias("key"), "group", "linked", "block"
    ).distinct()
    postings = (
        sets.select(
            F.explode("postings").alias("key"),
            F.struct("group", "linked").alias("other"),
            "block",
        )
        .groupBy("key", "other")
        .agg(F.collect_set("block").alias("blocks"))
    )
    return (
        probes.join(postings, "key")
        .filter("NOT (linked AND other.linked AND group = other.group)")
        .withColumn("other_block", F.explode("blocks"))
        .groupBy(_tile_key(F.col("block"), F.col("other_block")).alias("tile"))
        .agg(F.collect_set("key").alias("keys"))
    )


def _block_id(group: Column, salt: Column) -> Column:
    return F.xxhash64(group, salt)


def _tile_key(block: Column, other_block: Column) -> Column:
    return F.struct(
        F.least(block, other_block).alias("low"),
        F.greatest(block, other_block).alias("high"),
    )


def verify_pairs(
    sets: DataFrame, tiles: DataFrame, width: int, bands: SizeBands, spanning: bool
) -> DataFrame:
    """Return the similar pairs in each tile: ``doc_id``, ``other_id`` and the sizes ``n_shared`` and ``n_union``.

    If ``spanning`` is true, omit pairs that are already connected through other pairs in the same tile.
    """
    columns = ["doc_id", "other_id", "n_shared", "n_union"]

    def verify_tile(tile: pa.Table) -> pa.Table:
        pairs = np.concatenate(
            [np.empty((4, 0), np.int64), *_verify_tile(tile, width, bands, spanning)],
            axis=1,
        )
        return pa.table(list(pairs), names=columns)

    tile_blocks = tiles.select("tile.*", "keys").withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    is_candidate = F.col("keys").isNull() | F.arrays_overlap(
        F.concat("probes", "postings"), "keys"
    )
    return (
        sets.join(tile_blocks.hint("merge"), "block")
        .filter(is_candidate)
        .select("low", "high", "block", "doc_id", "content", "probes", "postings")
        .groupBy("low", "high")
        .applyInArrow(verify_tile, ", ".join(f"{name} bigint" for name in columns))
    )


def _verify_tile(
    tile: pa.Table, width: int, bands: SizeBands, spanning: bool
) -> Iterator[np.ndarray]:
    """Yield a matrix of similar pairs per set in the tile, with one column per :func:`verify_pairs` output row."""
    doc_ids = tile["doc_id"].to_numpy()
    sizes, bitsets = _build_bitsets(tile["content"].to_pylist(), width)
    components = np.arange(len(doc_ids))
    for row, candidates in _iter_candidates(tile):
        candidates = candidates[components[candidates] != components[row]]
        if not len(candidates):
            continue
        nonzero_words = np.flatnonzero(bitsets[row])
        n_shared = np.bitwise_count(
            bitsets[np.ix_(candidates, nonzero_words)] & bitsets[row, nonzero_words]
        ).sum(axis=1, dtype=np.int64)
        n_union = sizes[row] + sizes[candidates] - n_shared
        matches = np.flatnonzero(n_shared * bands.union >= n_union * bands.shared)
        if spanning:
            matched_components, first_indices = np.unique(
                components[candidates[matches]], return_index=True
            )
            components[np.isin(components, matched_components)] = components[row]
            matches = matches[first_indices]
        match_ids = doc_ids[candidates[matches]]
        yield np.stack(
            [
                match_ids.clip(max=doc_ids[row]),
                match_ids.clip(min=doc_ids[row]),
                n_shared[matches],
                n_union[matches],
            ]
        )


def _iter_candidates(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with the rows whose postings match its probes. Two-block tiles yield only cross-block pairs."""
    inverted_index: dict[int, int] = defaultdict(int)
    for row, keys in enumerate(tile["postings"].to_numpy()):
        for key in keys.tolist():
            inverted_index[key] |= 1 << row
    blocks = tile["block"].to_numpy()
    is_single_block = tile["low"][0] == tile["high"][0]
    for row, keys in enumerate(tile["probes"].to_numpy()):
        if bitmask := reduce(or_, map(inverted_index.__getitem__, keys.tolist()), 0):
            packed_bits = np.frombuffer(
                bitmask.to_bytes(len(blocks) // 8 + 1, "little"), np.uint8
            )
            candidates = np.flatnonzero(np.unpackbits(packed_bits, bitorder="little"))
            yield row, (
                candidates
                if is_single_block
                else candidates[blocks[candidates] != blocks[row]]
            )


def _build_bitsets(contents: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle count and a bitset of the shingles it shares with other texts.

    Shingles are compared by their words rather than by hash, so the result is exact.
    """
    shingle_to_id: dict[tuple[bytes, ...], int] = defaultdict(count().__next__)
    sets = []
    for words in map(words_of, contents):
        shingles = zip(
            *(words[offset:] for offset in range(min(width, len(words)))), strict=False
        )
        sets.append(
            np.fromiter(set(map(shingle_to_id.__getitem__, shingles)), np.int64)
        )
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingle_ids = np.concatenate(sets)
    is_shared = np.bincount(shingle_ids) > 1
    row = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingle_ids]]
    bit = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        row * bitsets.shape[1] + (bit >> 6),
        np.uint64(1) << (bit & 63).astype(np.uint64),
    )
    return sizes, bitsets
