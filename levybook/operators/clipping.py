"""Estimate the normal range of individual receipts by sigma clipping their log amounts.

Clipping iterates until no more values are dropped, and one group may hold a third of the ledger, so
neither a ledger scan per iteration nor one task per whole group would scale. Instead, each group is
summarised as a histogram whose bins (``cells``) store count, mean, variance, min and max, and the
histogram is clipped. This is exact unless a clipping bound falls inside a bin. In that case the bins
near the bounds are refined from the ledger and the group is clipped again; a few passes suffice at any size.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levybook.runtime import checkpoint, prepare_lookup

GROUP_COLUMNS = ("office", "budget", "chapter")

# The logarithm of a 64-bit amount is below 44, so a group starts with fewer than 44 * 64 bins.
_CELLS_PER_LOG_UNIT = 64
_PIECES_PER_SPLIT = 1024
# Bounds shift slightly after refinement, so this many of the bins nearest to them are also split.
_NEARBY_CELLS = 64
_TOLERANCE = 1e-9
_RESULT_SCHEMA = (
    "kept bigint, dropped bigint, rounds int, low bigint, high bigint, typical double"
)


def _sigma_clip_batch(batch: pa.RecordBatch, deviations: float) -> pa.RecordBatch:
    """Sigma-clip all histograms in a batch at once. A bin that straddles a bound is kept or dropped by its mean."""
    histograms = batch["cells"]
    bins = histograms.flatten()
    group_idx = histograms.value_parent_indices().to_numpy()
    count, mean, variance, low, high = (
        bins.field(name).to_numpy()
        for name in ("count", "mean", "variance", "low", "high")
    )
    offsets = np.searchsorted(group_idx, np.arange(batch.num_rows + 1))
    log_low, log_high = np.log(low), np.log(high)
    mean = np.clip(mean, log_low, log_high)

    def reduce_groups(values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        return ufunc.reduceat(values, offsets[:-1])

    is_kept = np.ones(len(group_idx), bool)
    bound_distance = np.full(len(group_idx), np.inf)
    iterations = np.zeros(batch.num_rows, np.int32)
    while True:
        weight = count * is_kept
        n_kept = reduce_groups(weight)
        group_mean = reduce_groups(weight * mean) / n_kept
        delta = mean - group_mean[group_idx]
        cutoff = (
            deviations * np.sqrt(reduce_groups(weight * (variance + delta**2)) / n_kept)
            + _TOLERANCE
        )[group_idx]
        for bound in (group_mean[group_idx] - cutoff, group_mean[group_idx] + cutoff):
            distance = np.maximum(log_low - bound, bound - log_high)
            np.minimum(
                bound_distance,
                distance,
                out=bound_distance,
                where=is_kept & (low < high),
            )
        is_outlier = is_kept & (np.abs(delta) > cutoff)
        if not is_outlier.any():
            break
        iterations += reduce_groups(is_outlier, np.logical_or)
        is_kept &= ~is_outlier

    spans_bound = bound_distance <= 0
    distance_rank = (
        np.lexsort((bound_distance, group_idx)).argsort() - offsets[group_idx]
    )
    near_bound = (
        (distance_rank < _NEARBY_CELLS)
        & (low < high)
        & reduce_groups(spans_bound, np.logical_or)[group_idx]
    )
    results = {
        "kept": n_kept,
        "dropped": reduce_groups(count) - n_kept,
        "rounds": iterations,
        "low": reduce_groups(np.where(is_kept, low, high.max()), np.minimum),
        "high": reduce_groups(np.where(is_kept, high, 0), np.maximum),
        "typical": np.exp(group_mean),
        "to_cut": pa.ListArray.from_arrays(offsets, spans_bound | near_bound),
    }
    return pa.record_batch(
        {**{name: batch[name] for name in batch.column_names}, **results}
    )


def _sigma_clip_batches(
    batches: Iterator[pa.RecordBatch], deviations: float
) -> Iterator[pa.RecordBatch]:
    return (_sigma_clip_batch(batch, deviations) for batch in batches if batch.num_rows)


def _coarse_bin(amount: str) -> Column:
    return F.floor(F.log(amount) * _CELLS_PER_LOG_UNIT).alias("coarse_cell")


def _build_histogram(amounts: DataFrame, *cell: Column) -> DataFrame:
    log_amount = F.log("amount")
    bin_stats = F.struct(
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
        F.count("*").alias("count"),
        F.avg(log_amount).alias("mean"),
        F.var_pop(log_amount).alias("variance"),
    )
    return (
        amounts.groupBy(*GROUP_COLUMNS, *cell)
        .agg(bin_stats.alias("cell"))
        .select(*GROUP_COLUMNS, "cell")
    )


def _refine_histogram(amounts: DataFrame, unconverged: DataFrame) -> DataFrame:
    """Return the bins of unconverged groups, with those flagged ``to_cut`` split into finer bins."""
    bins = unconverged.select(
        *GROUP_COLUMNS,
        F.inline(F.arrays_zip("cells", "to_cut")).alias("cell", "to_cut"),
    )
    to_split = prepare_lookup(
        bins.filter("to_cut").select(
            *GROUP_COLUMNS, "cell.low", "cell.high", _coarse_bin("cell.low")
        )
    )
    # Every bin lies within one coarse bin. Adding that to the join key reduces skew from large groups.
    to_rebin = amounts.select("*", _coarse_bin("amount")).join(
        to_split, [*GROUP_COLUMNS, "coarse_cell"]
    )
    to_rebin = to_rebin.filter("amount BETWEEN low AND high")
    sub_bin = F.expr(f"(amount - low) div ((high - low) div {_PIECES_PER_SPLIT} + 1)")
    return (
        bins.filter(~F.col("to_cut"))
        .drop("to_cut")
        .unionByName(_build_histogram(to_rebin, F.col("low"), sub_bin))
    )


def compute_clipped_baselines(rows: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute the count, range and geometric mean of non-outlier receipts per office, budget and chapter."""
    if deviations < 1:
        raise ValueError("Clipping at less than one deviation could drop every amount.")
    amounts = rows.filter((F.col("amount") > 0) & F.col("code").isNotNull()).select(
        *GROUP_COLUMNS, "amount"
    )
    bins = _build_histogram(amounts, _coarse_bin("amount"))
    needs_refinement = F.array_contains("to_cut", True)
    converged = []
    while True:
        histograms = bins.groupBy(*GROUP_COLUMNS).agg(
            F.sort_array(F.collect_list("cell")).alias("cells")
        )
        schema = f"{histograms.schema.toNullable().toDDL()}, {_RESULT_SCHEMA}, to_cut array<boolean>"
        clipped = checkpoint(
            histograms.mapInArrow(
                partial(_sigma_clip_batches, deviations=deviations), schema
            ).withColumn("cells", F.when(needs_refinement, F.col("cells")))
        )
        converged.append(clipped.filter(~needs_refinement).drop("cells", "to_cut"))
        unconverged = clipped.filter(needs_refinement)
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged)
        bins = _refine_histogram(amounts, unconverged)
