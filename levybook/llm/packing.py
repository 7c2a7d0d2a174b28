"""Pack token IDs into fixed-length training sequences without splitting documents that fit in one sequence."""

import io
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook import files
from levybook.llm.arrays import flatten_bytes, slices_by_size
from levybook.llm.best_fit import best_fit_decreasing
from levybook.llm.scratch import keep
from levybook.llm.tokenizer import BatchEncoder, Ranks, get_eos_id

_SEQUENCE_SCHEMA = (
    "shard bigint, sequence int, n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,"
    " doc_ids array<bigint>, row_nos array<bigint>, piece_nos array<int>"
)
_IDS_PER_BATCH = 1 << 18


def select_id_dtype(ranks: Ranks, seq_length: int) -> np.dtype:
    """Return the little-endian dtype for token and position IDs: uint16 if they fit, otherwise uint32."""
    return np.dtype(
        "<u2" if max(get_eos_id(ranks), seq_length - 1) < 1 << 16 else "<u4"
    )


def pack_sequences(
    documents: DataFrame,
    ranks: Ranks,
    seq_length: int = 2048,
    shard_bytes: int = 1 << 24,
) -> DataFrame:
    """Tokenize ``text`` and best-fit pack it into sequences of ``seq_length`` tokens, one row per sequence.

    Each document ends with the EOS token. Documents longer than a sequence are split into full-length chunks
    plus a remainder, never truncated. Consecutive rows with up to ``shard_bytes`` of text form a shard, which
    is packed within its input partition. A few thousand chunks are enough to fill sequences almost completely,
    so no shuffle is needed.

    Each output row has its ``shard`` and ``sequence`` number, ``n_tokens`` (excluding padding), and
    ``input_ids`` and ``position_ids`` as arrays of the dtype from :func:`select_id_dtype`. Positions reset at
    each segment and at the padding. ``cu_seqlens`` holds the segment offsets, starting at 0, for attention
    masks. ``doc_ids``, ``row_nos`` and ``piece_nos`` identify each segment's source; the row number
    distinguishes rows that share an ID.

    Null or empty text produces only the EOS token. IDs may be null, and duplicate rows are packed separately.
    Other columns are ignored, and empty input returns no rows. The result is deterministic for the same input
    and partitioning.
    """
    if seq_length < 1:
        raise ValueError("length must be positive.")
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(ranks)
    dtype = select_id_dtype(ranks, seq_length)
    eos_id = get_eos_id(ranks)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = BatchEncoder(broadcast_ranks.value, dtype)
        eos_suffix = np.array([eos_id], dtype)
        for batch in batches:
            for shard_slice in slices_by_size(batch["text"], shard_bytes):
                encoded_docs = [
                    np.concatenate([ids, eos_suffix])
                    for ids in encode(batch["text"][shard_slice])
                ]
                yield from _pack_shard(
                    batch[shard_slice], encoded_docs, seq_length, eos_id
                )

    row_no = F.monotonically_increasing_id().alias("row_no")
    text = F.make_valid_utf8("text").alias("text")
    return documents.select(F.col("doc_id").cast("bigint"), row_no, text).mapInArrow(
        pack_batches, _SEQUENCE_SCHEMA
    )


def _pack_shard(
    shard: pa.RecordBatch, encoded_docs: list[np.ndarray], seq_length: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield the :func:`pack_sequences` rows for one shard, using its first ``row_no`` as the shard number."""
    chunk_keys = [
        (row, chunk_idx)
        for row, ids in enumerate(encoded_docs)
        for chunk_idx in range(-(-len(ids) // seq_length))
    ]
    chunks = [
        encoded_docs[row][chunk_idx * seq_length : (chunk_idx + 1) * seq_length]
        for row, chunk_idx in chunk_keys
    ]
    bins = best_fit_decreasing(list(map(len, chunks)), seq_length)
    batch_size = _IDS_PER_BATCH // seq_length + 1
    for start in range(0, len(bins), batch_size):
        batch_bins = bins[start : start + batch_size]
        row, chunk_idx = np.array(
            [chunk_keys[i] for bin_items in batch_bins for i in bin_items], np.int32
        ).T
        lineage_columns = {
            "doc_ids": shard["doc_id"].take(row),
            "row_nos": shard["row_no"].take(row),
            "piece_nos": chunk_idx,
        }
        offsets = np.cumsum([0, *map(len, batch_bins)], dtype=np.int32)
        yield pa.record_batch(
            {
                "shard": pa.repeat(shard["row_no"][0], len(batch_bins)),
                "sequence": np.arange(start, start + len(batch_bins), dtype=np.int32),
                **_build_sequence_arrays(
                    [[chunks[i] for i in bin_items] for bin_items in batch_bins],
                    seq_length,
                    pad_id,
                ),
                **{
                    name: pa.ListArray.from_arrays(offsets, values)
                    for name, values in lineage_columns.items()
                },
            }
        )


def _build_sequence_arrays(
    bins: list[list[np.ndarray]], seq_length: int, pad_id: int
) -> dict[str, pa.Array]:
    """Build the token count, input IDs, position IDs and segment offsets for each bin of chunks."""
    positions = np.arange(seq_length, dtype=bins[0][0].dtype)
    padding = np.full_like(positions, pad_id)
    cu_seqlens = [list(accumulate(map(len, chunks), initial=0)) for chunks in bins]
    padded_bins = [
        [*chunks, padding[offsets[-1] :]]
        for chunks, offsets in zip(bins, cu_seqlens, strict=True)
    ]
    return {
        "n_tokens": pa.array([offsets[-1] for offsets in cu_seqlens], pa.int32()),
        "input_ids": pa.array(b"".join(chunks) for chunks in padded_bins),
        "position_ids": pa.array(
            b"".join(positions[: len(chunk)] for chunk in chunks)
            for chunks in padded_bins
        ),
        "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
    }


def write_matrices(sequences: DataFrame, output_dir: str, dtype: np.dtype) -> DataFrame:
    """Write each shard from :func:`pack_sequences` to ``shard-<number>.npz``.

    Each file contains the ``input_ids`` and ``position_ids`` matrices, and ``cu_seqlens``: the offsets of all
    segments, including padding, in the flattened matrix. Writes are atomic, so tasks are safe to retry.

    Returns one row per file with ``shard``, ``path`` and ``sequences``.
    """
    qualified_dir = files.qualify_path(sequences.sparkSession, output_dir)
    files.make_directory(sequences.sparkSession, output_dir)

    def write_shard(table: pa.Table) -> pa.Table:
        table, filename = (
            table.sort_by("sequence"),
            f"shard-{table['shard'][0].as_py():06d}.npz",
        )
        matrices = {
            column: flatten_bytes(table[column].combine_chunks())[0]
            .view(dtype)
            .reshape(len(table), -1)
            for column in ("input_ids", "position_ids")
        }
        cu_seqlens = np.flatnonzero(np.r_[matrices["position_ids"].ravel() == 0, True])
        buffer = io.BytesIO()
        np.savez(buffer, **matrices, cu_seqlens=cu_seqlens)
        files.write_atomically_in_task(qualified_dir, filename, buffer.getvalue())
        return pa.table(
            {
                "shard": table["shard"][:1],
                "path": [f"{output_dir}/{filename}"],
                "sequences": [len(table)],
            }
        )

    shards = sequences.select("shard", "sequence", "input_ids", "position_ids").groupBy(
        "shard"
    )
    return keep(
        shards.applyInArrow(write_shard, "shard bigint, path string, sequences bigint")
    )
