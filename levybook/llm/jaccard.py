"""Exact Jaccard similarity self-join on word shingles, using the filter in :mod:`levybook.llm.segments`.

1. Count all segments, and prune shingle sets that have too many unique segments to match any other set.
2. Deduplicate identical sets, and index the representatives by their segments and one-deletion neighbours.
3. For each set, use the posting list lengths to choose the cheapest probes that cannot miss a match.
4. Verify candidate pairs against their words, in the tiles defined by :mod:`levybook.llm.tiles`.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
width forms a single shingle. A text that is null or has no words yields the empty set. Empty sets and rows with
a null id match nothing. Rows that share an id form one graph node, linked to the matches of all their texts.
Texts are never truncated, other columns are ignored, and empty input produces empty output.
``block_shingles`` limits how much data one task compares and does not affect the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.llm import tiles
from levybook.llm.arrays import slices_by_size
from levybook.llm.components import connected_components
from levybook.llm.scratch import Materializer, keep, scratch
from levybook.llm.segments import SizeBands, allocate_differences, shingle_hashes

BLOCK_SHINGLES = 1 << 18

_BAND_SIGNATURES_TYPE = pa.struct(
    {"needed": pa.int64(), "signatures": pa.list_(pa.int64())}
)
_PROFILE_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "fingerprint": pa.binary(),
        "cuts": pa.list_(_BAND_SIGNATURES_TYPE),
    }
)
_PROBE_PLAN_TYPE = pa.struct(
    {
        "group": pa.int64(),
        "probes": pa.list_(pa.int64()),
        "postings": pa.list_(pa.int64()),
    }
)
_BYTES_PER_BATCH = 1 << 19


def find_similar_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Group documents with identical shingle sets into equivalence classes and find all similar pairs of classes.

    The first DataFrame has ``doc_id``, ``n_shingles`` and ``class_id`` for each input row. The second has
    ``doc_id`` and ``other_id``, the ids of two classes in ascending order, with ``n_shared`` and ``n_union``.
    """
    bands = SizeBands(threshold)
    with scratch(documents.sparkSession) as materialize:
        members, sets = _build_candidate_sets(documents, width, bands, materialize)
        blocked_sets = tiles.assign_blocks(
            sets, tiles.find_oversized_groups(sets, block_shingles)
        )
        pairs = tiles.verify_pairs(
            blocked_sets,
            materialize(tiles.build_candidate_tiles(blocked_sets)),
            width,
            bands,
            spanning=False,
        )
        return keep(members), keep(pairs.filter("doc_id != other_id").distinct())


def find_similar_groups(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Pairs within a known component are skipped, so the cost is linear in the number of near-duplicates.
    """
    bands = SizeBands(threshold)
    with scratch(documents.sparkSession) as materialize:
        members, sets = _build_candidate_sets(documents, width, bands, materialize)
        edges = members.select("doc_id", "class_id")

        def find_edges(blocked_sets: DataFrame, selected_tiles: DataFrame) -> DataFrame:
            return tiles.verify_pairs(
                blocked_sets, materialize(selected_tiles), width, bands, spanning=True
            ).select("doc_id", "other_id")

        oversized_groups = tiles.find_oversized_groups(sets, block_shingles)
        if not oversized_groups.isEmpty():
            roots = connected_components(
                find_edges(
                    tiles.assign_blocks(sets, oversized_groups),
                    tiles.build_spanning_tree_tiles(oversized_groups),
                ),
                materialize,
            )
            edges, sets = edges.union(roots), _regroup_large_components(
                sets, roots, block_shingles, materialize
            )
            oversized_groups = tiles.find_oversized_groups(sets, block_shingles)
        blocked_sets = tiles.assign_blocks(sets, oversized_groups)
        roots = connected_components(
            edges.union(
                find_edges(blocked_sets, tiles.build_candidate_tiles(blocked_sets))
            ),
            materialize,
        )
        labelled = members.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return keep(
            labelled.select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id per group from :func:`find_similar_groups`, plus all rows with a null id."""
    groups = find_similar_groups(documents, width, threshold)
    representatives = keep(
        groups.filter("doc_id = component_id").groupBy("doc_id").count()
    )
    unique_id_rows = documents.join(
        representatives.filter("count = 1"), "doc_id", "semi"
    )
    retained_rows = documents.filter(F.col("doc_id").isNull()).unionByName(
        unique_id_rows
    )
    duplicate_ids = representatives.filter("count > 1")
    if duplicate_ids.isEmpty():
        return retained_rows
    selected_row = F.max_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    return retained_rows.unionByName(
        documents.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(selected_row)
        .select("row.*")
    )


def _build_candidate_sets(
    documents: DataFrame, width: int, bands: SizeBands, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each row's equivalence class, and the representative sets that may have a match, ready for tiling."""
    content = F.coalesce(documents["text"], F.lit("")).cast("binary")
    texts = documents.select(F.col("doc_id").cast("bigint"), content.alias("content"))
    profiles = _compute_set_profiles(texts, width, bands, materialize)
    classes = materialize(
        profiles.filter("NOT alone AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"))
    )
    members = materialize(
        profiles.join(classes, "fingerprint", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias(
                "class_id"
            ),
        )
    )
    representatives = texts.join(
        classes.select(F.col("class_id").alias("doc_id")), "doc_id", "semi"
    ).distinct()
    numbered_sets = materialize(
        representatives.withColumn("set_no", F.monotonically_increasing_id())
    )
    plans = tiles.colocate_sets(
        materialize(_build_probe_plans(numbered_sets, width, bands, materialize)),
        materialize,
    )
    return members, materialize(numbered_sets.join(plans, "set_no"))


def _compute_set_profiles(
    texts: DataFrame, width: int, bands: SizeBands, materialize: Materializer
) -> DataFrame:
    """Compute each set's ``size``, ``fingerprint`` and ``alone``, which is true if unique segments rule out a match."""

    def compute_profile(content: bytes) -> tuple:
        shingles = shingle_hashes(content, width)
        size, band_signatures = len(shingles), []
        for band in bands.of(size) if size else ():
            max_match_size = (
                bands.largest_partner(size)
                if size <= bands.largest(band)
                else bands.largest(band)
            )
            band_signatures.append(
                (
                    bands.too_many(size, max_match_size),
                    bands.signatures(shingles, band)[0].view(np.int64),
                )
            )
        return size, xxhash.xxh3_128_digest(shingles), band_signatures

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            profiles = pa.array(
                [compute_profile(content) for content in batch["content"].to_pylist()],
                _PROFILE_TYPE,
            )
            yield pa.RecordBatch.from_struct_array(profiles).append_column(
                "doc_id", batch["doc_id"]
            )

    schema = "size bigint, fingerprint binary, cuts array<struct<needed bigint, signatures array<bigint>>>"
    with scratch(texts.sparkSession) as materialize_temp:
        rows = texts.mapInArrow(profile_batches, f"{schema}, doc_id bigint")
        rows = materialize_temp(
            rows.withColumn("row_no", F.monotonically_increasing_id())
        )
        # A set is segmented in its own size band and at most the one below, so the low bit of cut_no encodes the band.
        unique_counts = (
            rows.select("row_no", F.posexplode("cuts"))
            .select(
                (F.col("row_no") * 2 + F.col("pos")).alias("cut_no"),
                F.explode("col.signatures").alias("part"),
            )
            .groupBy("part")
            .agg(F.min("cut_no").alias("cut_no"), F.count("*").alias("sets"))
            .filter("sets = 1")
            .groupBy(F.shiftright("cut_no", 1).alias("row_no"))
            .agg(
                F.array(*(F.count_if(F.col("cut_no") % 2 == i) for i in (0, 1))).alias(
                    "unique"
                )
            )
        )
        prunable_by_band = F.transform(
            "needed",
            lambda required, i: F.coalesce(F.get("unique", i), F.lit(0)) >= required,
        )
        with_counts = (
            rows.withColumn("needed", F.col("cuts.needed"))
            .drop("cuts")
            .join(unique_counts, "row_no", "left")
        )
        return materialize(
            with_counts.select(
                "doc_id",
                "size",
                "fingerprint",
                (~F.array_contains(prunable_by_band, False)).alias("alone"),
            )
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in slices_by_size(batch["content"], _BYTES_PER_BATCH)
    )


def _build_index_entries(
    sets: DataFrame, width: int, bands: SizeBands, whole: bool
) -> DataFrame:
    """Build index entries for each set and ``band``: one per ``segment`` if ``whole``, else one per deleted shingle."""
    column_names = [
        "set_no",
        "doc_id",
        "size",
        "band",
        "indexed",
        "whole",
        "segment",
        "signature",
    ]

    def iter_set_entries(
        set_no: int, doc_id: int, content: bytes
    ) -> Iterator[list[np.ndarray]]:
        shingles = shingle_hashes(content, width)
        for band in bands.of(size) if (size := len(shingles)) else ():
            segment_sums, segment = bands.signatures(shingles, band)
            segment, signature = (
                (np.arange(len(segment_sums)), segment_sums)
                if whole
                else (segment, segment_sums[segment] - shingles)
            )
            shared_values = (
                set_no,
                doc_id,
                size,
                band,
                size <= bands.largest(band),
                whole,
            )
            yield [
                *(np.full(len(segment), value) for value in shared_values),
                segment,
                signature.view(np.int64),
            ]

    def iter_entry_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            if chunks := [
                chunk for row in batch.to_pylist() for chunk in iter_set_entries(**row)
            ]:
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*chunks, strict=True)],
                    names=column_names,
                )

    schema = ", ".join(
        f"{name} {'boolean' if name in ('indexed', 'whole') else 'bigint'}"
        for name in column_names
    )
    return sets.mapInArrow(iter_entry_batches, schema)


def _build_probe_plans(
    sets: DataFrame, width: int, bands: SizeBands, materialize: Materializer
) -> DataFrame:
    """Return each set's ``group`` and the posting lists it looks up (``probes``) and appears in (``postings``).

    Posting lists for whole segments are keyed by signature, and those for one-deletion neighbours by its
    bitwise complement. The group id is the ``doc_id`` of one of the sets in the probed lists.
    """
    segments = materialize(_build_index_entries(sets, width, bands, whole=True))
    # One-deletion entries are numerous, and only those that match a whole segment are needed.
    signatures = materialize(segments.select("signature").distinct())
    entries = segments.unionByName(
        materialize(
            _build_index_entries(sets, width, bands, whole=False).join(
                signatures, "signature"
            )
        )
    )
    is_indexed = F.col("indexed")
    is_whole = F.col("whole")
    posting_stats = materialize(
        entries.groupBy("signature")
        .agg(
            F.count_if(is_indexed & is_whole).alias("wholes"),
            F.count_if(is_indexed & ~is_whole).alias("shortened"),
            F.min(F.when(is_indexed, F.col("doc_id"))).alias("first_id"),
            (F.count("*") > 1).alias("met"),
        )
        .filter("met AND first_id IS NOT NULL")
        .drop("met")
    )
    fields = [
        "band",
        "segment",
        "indexed",
        "whole",
        "signature",
        "wholes",
        "shortened",
        "first_id",
    ]

    @F.arrow_udf("group bigint, probes array<bigint>, postings array<bigint>")
    def plan_probes(sizes: pa.Array, shared_entries: pa.Array) -> pa.Array:
        columns = [
            column.to_numpy(zero_copy_only=False)
            for column in shared_entries.flatten().flatten()
        ]
        offsets = (
            shared_entries.offsets.to_numpy() - shared_entries.offsets[0].as_py()
        ).tolist()
        spans = zip(sizes.to_pylist(), map(slice, offsets, offsets[1:]), strict=True)
        return pa.array(
            [
                _build_probe_plan(bands, size, *(column[span] for column in columns))
                for size, span in spans
            ],
            _PROBE_PLAN_TYPE,
        )

    return (
        entries.join(posting_stats, "signature")
        .groupBy("set_no", "doc_id", "size")
        .agg(F.collect_list(F.struct(*fields)).alias("met"))
        .withColumn("plan", plan_probes("size", "met"))
        .select(
            "set_no",
            "size",
            F.coalesce("plan.group", "doc_id").alias("group"),
            "plan.probes",
            "plan.postings",
        )
    )


def _build_probe_plan(
    bands: SizeBands, size: int, *entries: np.ndarray
) -> tuple[int | None, np.ndarray, np.ndarray]:
    """Build one row of :func:`_build_probe_plans` from the index entries that a set shares with other sets."""
    (
        band,
        segment,
        is_indexed,
        is_whole,
        signature,
        whole_counts,
        deletion_counts,
        first_id,
    ) = entries
    other_whole_counts = whole_counts - (is_indexed & is_whole)
    probe_depth = np.zeros(len(band), np.int64)
    for band_no in bands.of(size):
        in_band = band == band_no
        n_segments = bands.segments(band_no)
        exact_cost = np.bincount(
            segment[in_band], (other_whole_counts * is_whole)[in_band], n_segments
        )
        neighbour_cost = np.bincount(
            segment[in_band],
            np.where(is_whole, deletion_counts, other_whole_counts)[in_band],
            n_segments,
        )
        # In each pair, the larger set probes for the smaller one.
        required_differences = bands.too_many(size, min(size, bands.largest(band_no)))
        probe_depth[in_band] = allocate_differences(
            exact_cost, neighbour_cost, required_differences
        )[segment[in_band]]
    whole_probe_mask = (other_whole_counts > 0) & (
        probe_depth >= np.where(is_whole, 1, 2)
    )
    deletion_probe_mask = (deletion_counts > 0) & is_whole & (probe_depth == 2)
    candidate_ids = first_id[whole_probe_mask | deletion_probe_mask]
    probes = np.concatenate(
        [signature[whole_probe_mask], ~signature[deletion_probe_mask]]
    )
    return (
        candidate_ids.min() if len(candidate_ids) else None,
        probes,
        np.where(is_whole, signature, ~signature)[is_indexed],
    )


def _regroup_large_components(
    sets: DataFrame, roots: DataFrame, block_shingles: int, materialize: Materializer
) -> DataFrame:
    """Move each known component that is larger than a block into its own group, flagged as ``linked``."""
    with_roots = sets.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    # Use the bitwise complement so the new group id cannot collide with an unlinked group keyed by the same doc_id.
    with_roots = with_roots.withColumn(
        "root", F.bitwise_not(F.coalesce("root", "doc_id"))
    )
    large_components = tiles.find_oversized_groups(
        with_roots.select(F.col("root").alias("group"), "size"), block_shingles
    )
    is_linked = F.col("salts").isNotNull()
    return materialize(
        with_roots.join(
            large_components.withColumnRenamed("group", "root"), "root", "left"
        )
        .withColumns(
            {
                "linked": is_linked,
                "group": F.when(is_linked, F.col("root")).otherwise(F.col("group")),
            }
        )
        .drop("root", "salts")
    )
