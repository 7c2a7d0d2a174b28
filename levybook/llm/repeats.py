"""Exact substring deduplication using suffix arrays over blocks partitioned by Spark.

A corpus is too large for a single suffix array, but it is enough to colocate identical windows in one block.

1. Assign each window an anchor that identical windows share. A window with a unique anchor cannot be a duplicate.
2. For each remaining anchor, derive a partition key (``home``) from one of the documents that contain it. A
   duplicated passage is then shuffled to one key as a single excerpt, regardless of how many anchors it has.
3. Deduplicate and count the excerpts. Split those under a skewed key by finer anchors and repartition them.
4. Hash the partition keys into blocks and find duplicate windows with each block's Burrows-Wheeler transform.

Hashes only route the text. Every removal is based on an exact byte comparison in step 4.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.llm.anchors import AnchorRuns, find_anchor_runs
from levybook.llm.arrays import flatten_bytes, concat_ranges
from levybook.llm.bwt import find_repeat_starts
from levybook.llm.corpus import KEY_COLUMNS, key_columns
from levybook.llm.scratch import Materializer, keep, scratch
from levybook.runtime import prepare_lookup

_PARTITION_KEY_BITS = (
    16  # A long document yields a separate partition key for every 2**16 bytes.
)
_SKEW_THRESHOLD_BLOCKS = 4


def remove_repeats(
    documents: DataFrame, length: int = 200, block_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs at more than one position.

    All occurrences are removed, including those within one document, and duplicates are detected on the
    original input. Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal spans as
    ``start`` and exclusive ``stop``, in UTF-8 bytes) and ``kept``, the remaining bytes, which may contain
    partial characters.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. IDs may be null or non-unique;
    duplicate rows count as duplicate text. Texts are never truncated, other columns are ignored, and empty
    input returns no rows. ``block_bytes`` sets the target block size and does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive.")
    content = F.coalesce(documents["text"], F.lit("")).cast("binary").alias("content")
    texts = documents.select(*key_columns(documents), "doc_id", content)
    anchor_choices = length - length // 3
    with scratch(documents.sparkSession) as materialize:
        excerpts = materialize(
            _extract_candidate_excerpts(texts, length, anchor_choices, materialize)
        )
        split_levels = sorted(
            {anchor_choices, anchor_choices // 8 + 1, 1}, reverse=True
        )
        windows = _find_repeated_windows(
            excerpts, KEY_COLUMNS, length, split_levels, block_bytes, materialize
        )
        byte_span = F.struct("start", (F.col("stop") + length - 1).alias("stop"))
        spans = keep(
            windows.groupBy(*KEY_COLUMNS)
            .agg(F.sort_array(F.collect_set(byte_span)).alias("spans"))
            .select(
                *KEY_COLUMNS,
                _merged(
                    F.col("spans"), lambda left, right: right.start <= left.stop
                ).alias("removed"),
            )
        )
    return texts.join(spans, KEY_COLUMNS, "left").select(
        "doc_id",
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.coalesce("removed", F.array()).alias("removed"),
        F.coalesce(_remove_spans(F.col("content"), F.col("removed")), "content").alias(
            "kept"
        ),
    )


def _extract_candidate_excerpts(
    texts: DataFrame, length: int, anchor_choices: int, materialize: Materializer
) -> DataFrame:
    """Return the excerpts that may be duplicated, with their ``offset``, ``content`` and partition key ``home``."""

    def compute_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if chunks := list(
                find_anchor_runs(batch["content"], length, anchor_choices)
            ):
                runs = AnchorRuns(*map(np.concatenate, zip(*chunks, strict=True)))
                keys = batch.select(KEY_COLUMNS).take(runs.row).columns
                yield pa.record_batch(
                    [*keys, *runs[1:]], names=[*KEY_COLUMNS, *AnchorRuns._fields[1:]]
                )

    schema = "key_id bigint, key_sum int, start bigint, stop bigint, anchor bigint, occurrences bigint"
    anchor_runs = materialize(
        texts.select(*KEY_COLUMNS, "content").mapInArrow(compute_anchor_runs, schema)
    )
    partition_keys = materialize(
        anchor_runs.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min(
                F.xxhash64("key_id", F.shiftright("start", _PARTITION_KEY_BITS))
            ).alias("home"),
        )
        .filter("occurrences > 1")
        .select("anchor", "home")
    )
    merged_runs = _merged(
        F.col("parts"),
        lambda left, right: (right.start <= left.stop) & (right.home == left.home),
    )
    candidates = materialize(
        anchor_runs.join(partition_keys, "anchor")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop", "home"))).alias(
                "parts"
            )
        )
        .select(*KEY_COLUMNS, F.inline(merged_runs))
    )
    content = F.substring(
        "content", F.col("start") + 1, F.col("stop") - F.col("start") + length - 1
    )
    return texts.join(candidates, KEY_COLUMNS).select(
        *KEY_COLUMNS, F.col("start").alias("offset"), "home", content.alias("content")
    )


def _find_repeated_windows(
    excerpts: DataFrame,
    key_cols: Sequence[str],
    length: int,
    split_levels: Sequence[int],
    block_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``[start, stop)`` ranges where duplicate windows begin in each text identified by ``key_cols``."""
    digest = F.unhex(
        F.sha2(F.concat(F.format_string("%d:", "home").cast("binary"), "content"), 256)
    ).alias("digest")
    deduplicated = materialize(
        excerpts.groupBy("home", "content")
        .agg(
            F.sum("copies" if "copies" in excerpts.columns else F.lit(1)).alias(
                "copies"
            )
        )
        .select("*", digest, F.octet_length("content").alias("size"))
    )
    bytes_per_key = deduplicated.groupBy("home").agg(F.sum("size").alias("load"))
    total_bytes, max_key_bytes = (
        value or 0 for value in bytes_per_key.agg(F.sum("load"), F.max("load")).first()
    )
    num_blocks = total_bytes // block_bytes + 1
    if split_levels and max_key_bytes > _SKEW_THRESHOLD_BLOCKS * block_bytes:
        skewed_keys = prepare_lookup(
            bytes_per_key.filter(
                F.col("load") > _SKEW_THRESHOLD_BLOCKS * block_bytes
            ).select("home")
        )
        sub_excerpts = materialize(
            _split_by_anchor(
                deduplicated.join(skewed_keys, "home", "semi"), length, split_levels[0]
            )
        )
        repeat_ranges = _search_blocks(
            deduplicated.join(skewed_keys, "home", "anti"), length, num_blocks
        ).union(
            _find_repeated_windows(
                sub_excerpts,
                ["whole"],
                length,
                split_levels[1:],
                block_bytes,
                materialize,
            )
        )
    else:
        repeat_ranges = _search_blocks(deduplicated, length, num_blocks)
    return (
        excerpts.select(*key_cols, "offset", digest)
        .join(repeat_ranges, "digest")
        .select(
            *key_cols,
            *(
                (F.col("offset") + F.col(bound)).alias(bound)
                for bound in ("start", "stop")
            ),
        )
    )


def _split_by_anchor(
    excerpts: DataFrame, length: int, anchor_choices: int
) -> DataFrame:
    """Split excerpts into one sub-excerpt per anchor, using the anchor as the new partition key.

    When ``anchor_choices`` is 1, each sub-excerpt is a single window.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["content"])
            for runs in find_anchor_runs(batch["content"], length, anchor_choices):
                sizes = runs.stop - runs.start + length - 1
                output_offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
                content = data[concat_ranges(offsets[runs.row] + runs.start, sizes)]
                buffers = [None, pa.py_buffer(output_offsets), pa.py_buffer(content)]
                yield pa.record_batch(
                    {
                        "whole": batch["digest"].take(runs.row),
                        "copies": batch["copies"].take(runs.row),
                        "offset": runs.start,
                        "home": runs.anchor,
                        "content": pa.Array.from_buffers(
                            pa.binary(), len(sizes), buffers
                        ),
                    }
                )

    return excerpts.mapInArrow(
        split_batches,
        "whole binary, copies bigint, offset bigint, home bigint, content binary",
    )


def _search_blocks(excerpts: DataFrame, length: int, num_blocks: int) -> DataFrame:
    """Return the ranges where duplicate windows begin in each excerpt, using a Burrows-Wheeler transform per block."""

    def search_block(block: pa.Table) -> pa.Table:
        data, offsets = flatten_bytes(block["content"].combine_chunks())
        is_repeat = find_repeat_starts(
            data, offsets, block["copies"].to_numpy(), length
        )
        boundaries = np.union1d(
            np.flatnonzero(is_repeat[1:] != is_repeat[:-1]) + 1, offsets
        )
        is_repeat_run = is_repeat[boundaries[:-1]]
        start = boundaries[:-1][is_repeat_run]
        stop = boundaries[1:][is_repeat_run]
        row = np.searchsorted(offsets, start, side="right") - 1
        return pa.table(
            {
                "digest": block["digest"].take(row),
                "start": start - offsets[row],
                "stop": stop - offsets[row],
            }
        )

    block_id = F.pmod(F.xxhash64("home"), F.lit(num_blocks)).alias("block_no")
    grouped = excerpts.select(block_id, "digest", "copies", "content").groupBy(
        "block_no"
    )
    return grouped.applyInArrow(
        search_block, "digest binary, start bigint, stop bigint"
    )


def _merged(ranges: Column, should_merge: Callable[[Column, Column], Column]) -> Column:
    """Merge consecutive sorted ranges for which ``should_merge(previous, current)`` is true."""
    first_ranges = F.filter(
        ranges,
        lambda item, i: ~F.coalesce(
            should_merge(F.get(ranges, i - 1), item), F.lit(False)
        ),
    )
    last_ranges = F.filter(
        ranges,
        lambda item, i: ~F.coalesce(
            should_merge(item, F.get(ranges, i + 1)), F.lit(False)
        ),
    )
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda first, last: first.withField("stop", last.stop),
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return ``content`` with the given byte spans removed, or null if ``spans`` is null."""

    def extract_gap(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1).stop, F.lit(0))
        stop = F.coalesce(F.get(spans, i).start, F.octet_length(content))
        return F.substring(content, start + 1, stop - start).cast("string")

    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.array_size(spans)), extract_gap), ""
    ).cast("binary")
