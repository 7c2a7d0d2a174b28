"""Controlled rounding: round a table to whole units so that its rows, columns and total still add up.

Implements the cycle-based method of Cox, "A constructive procedure for unbiased controlled rounding"
(1987), but always takes the smaller of the two possible adjustments where the paper picks one at random.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.functions.money import MINOR_PER_MAJOR
from levybook.runtime import spread

# Values have six decimal places, so remainders are exact integers in millionths of a minor unit.
_MICROS_PER_MINOR = 10**6
_MICROS_PER_MAJOR = MINOR_PER_MAJOR * _MICROS_PER_MINOR


def _find_cycle(is_fractional: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find a cycle of fractional cells that alternates row and column moves, and return it as index arrays.

    Every row and column sums to whole units, so any that contains a fractional cell contains at least two.
    """
    row, column = np.argwhere(is_fractional)[0]
    path, visited_at = [], {}
    while True:
        along_row = len(path) % 2 == 0
        node = ("row", row) if along_row else ("column", column)
        if node in visited_at:
            return tuple(np.array(path[visited_at[node] :]).T)
        visited_at[node] = len(path)
        if along_row:
            column = next(
                idx for idx in np.flatnonzero(is_fractional[row]) if idx != column
            )
        else:
            row = next(
                idx for idx in np.flatnonzero(is_fractional[:, column]) if idx != row
            )
        path.append((row, column))


def _choose_roundings(cells: pd.DataFrame) -> pd.DataFrame:
    """Add an ``up`` column to one table's cells: 1 to round up, 0 to round down."""
    row_idx, col_idx = (
        pd.factorize(cells[name], sort=True)[0] for name in ("line_code", "district")
    )
    grid = np.zeros((row_idx.max() + 2, col_idx.max() + 2), np.int64)
    grid[row_idx, col_idx] = cells["remainder"]
    # A slack column and row pad every sum to a whole number of units.
    grid[:, -1] = -grid.sum(axis=1) % _MICROS_PER_MAJOR
    grid[-1, :] = -grid.sum(axis=0) % _MICROS_PER_MAJOR

    while (is_fractional := grid % _MICROS_PER_MAJOR != 0).any():
        cycle = _find_cycle(is_fractional)
        signs = np.resize([1, -1], len(cycle[0]))
        max_steps = np.where(signs > 0, _MICROS_PER_MAJOR - grid[cycle], grid[cycle])
        grid[cycle] += signs * min(
            max_steps.min(), max_steps.max() - _MICROS_PER_MAJOR, key=abs
        )
    return cells.assign(up=grid[row_idx, col_idx] // _MICROS_PER_MAJOR)


def with_balanced_units(totals: DataFrame, period: str = "month") -> DataFrame:
    """Add rounded ``units`` to line totals, keeping the error of every cell and sum in a period below one unit.

    Each period is processed in a single task; its table has at most one cell per configured line and district.
    """
    remainder = F.pmod("value", F.lit(MINOR_PER_MAJOR))
    cells = spread(totals, period).withColumn(
        "remainder", (remainder * _MICROS_PER_MINOR).cast("long")
    )
    roundings = cells.groupBy(period).applyInPandas(
        _choose_roundings, f"{cells.schema.toDDL()}, up bigint"
    )
    rounded_down = ((F.col("value") - remainder) / MINOR_PER_MAJOR).cast("long")
    return roundings.select(
        *totals.columns, (rounded_down + F.col("up")).alias("units")
    )
