"""Exact ranks and interpolated quantiles that scale to any number of rows.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead counts
rows per value, then buckets the values into two nested grids of logarithmic cells. A value's rank is
the sum of three cumulative counts: over the coarse cells, over the fine cells in its coarse cell, and
over the values in its fine cell. Doubles have 64 bits, so none of these windows can exceed six million
rows, regardless of table size or skew.

Joins on the value counts are null-safe. This stops Spark from pushing inferred not-null filters below
the aggregation, so all three stages reuse the same shuffle.
"""

from __future__ import annotations

import math
import operator
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.aggregates import row_count
from cardpulse.operators.skew import join_null_safe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}

# Number of cells per power of two.
_GRID_RESOLUTIONS = {"coarse_cell": 2.0**8, "fine_cell": 2.0**30}
# Grid resolutions for ``collect_quantiles``. The first grid has 67,000 cells; each refinement splits a cell into 4,096.
_REFINEMENT_RESOLUTIONS = (2.0**4, 2.0**16, 2.0**28, 2.0**40)
# The smallest positive double is 2 ** -1074, so this shift makes every logarithm positive.
_EXPONENT_SHIFT = 1075


def _cell_index(resolution: float) -> Column:
    """Return the order-preserving cell index of ``value`` in a grid with ``resolution`` cells per power of two."""
    signed_log = F.signum("value") * F.coalesce(
        F.log2(F.abs("value")) + _EXPONENT_SHIFT, F.lit(0.0)
    )
    return F.floor(signed_log * resolution)


def _grid_cell_column(cell_col: str) -> Column:
    return _cell_index(_GRID_RESOLUTIONS[cell_col]).alias(cell_col)


def _count_values(df: DataFrame, col_name: str, group_cols: Sequence[str]) -> DataFrame:
    """Return value counts as ``(*group_cols, value, copies)``, plus the value's cell index in each grid."""
    values = df.select(
        *group_cols, F.col(col_name).cast("double").alias("value")
    ).filter(F.col("value").isNotNull())
    return (
        values.groupBy(*group_cols, "value")
        .agg(row_count().alias("copies"))
        .select("*", *map(_grid_cell_column, _GRID_RESOLUTIONS))
    )


def _rank_subcells(
    values: DataFrame, group_cols: Sequence[str], cell_col: str
) -> DataFrame:
    """Rank cells within their parent cell, whose rank offset is the input's ``below`` column.

    In the output, ``below`` counts the rows before a cell, and ``up_to`` also includes the cell's own rows.
    """
    cells = values.groupBy(*group_cols, "below", cell_col).agg(
        F.sum("copies").alias("copies")
    )
    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*group_cols, "below").orderBy(cell_col)
    )
    return _with_rank_offset(
        cells.withColumn("up_to", F.col("below") + cumulative_count)
    )


def _with_rank_offset(cells: DataFrame) -> DataFrame:
    return cells.withColumn("below", F.col("up_to") - F.col("copies")).drop("copies")


def _covers_position(position: Column) -> Column:
    """Check whether a row's rank range includes the floor or ceiling of a zero-based position."""
    return (F.col("below") <= F.ceil(position)) & (F.col("up_to") > F.floor(position))


def _interpolate(low: Column, high: Column, position: Column) -> Column:
    """Linearly interpolate between two adjacent values at a fractional position, starting from the nearer value."""
    fraction = position - F.floor(position)
    return (
        F.when(low == high, low)
        .when(fraction < 0.5, low + (high - low) * fraction)
        .otherwise(high - (high - low) * (1 - fraction))
    )


def _quantile_from_ranks(probability: float, n: Column) -> Column:
    """Aggregate ranked rows to a quantile of their ``n`` smallest values."""
    position = (n - 1) * probability
    adjacent_value = F.when(_covers_position(position), F.col("value"))
    return _interpolate(F.min(adjacent_value), F.max(adjacent_value), F.max(position))


def rank_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return each distinct non-null ``value`` with exclusive (``below``) and inclusive (``up_to``) cumulative counts."""
    counts = _count_values(df, col_name, ())
    values = counts.withColumn("below", F.lit(0))
    for cell_col in _GRID_RESOLUTIONS:
        values = join_null_safe(
            counts, _rank_subcells(values, (), cell_col).drop("up_to"), [cell_col]
        )
    return _rank_subcells(values, (), "value").select("value", "below", "up_to")


def compute_quantiles_of_smallest(
    ranks: DataFrame, n: int, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row with the quantiles of the ``n`` smallest values, given the output of ``rank_values``."""
    covers_quantile = reduce(
        operator.or_,
        (_covers_position(F.lit((n - 1) * p)) for p in probabilities.values()),
    )
    return ranks.filter(covers_quantile).agg(
        *(
            _quantile_from_ranks(p, F.lit(n)).alias(label)
            for label, p in probabilities.items()
        )
    )


def compute_exact_quantiles(
    df: DataFrame,
    col_name: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Return ``(*group_cols, n, *probabilities)``, with quantile p at position p * (n - 1) of the sorted non-null values.

    Only the cells around each position are subdivided, at most two per group and probability. They are
    broadcast if ``group_cols`` is empty, or if the caller sets ``few_groups`` to guarantee a bounded group count.
    """
    counts = _count_values(df, col_name, group_cols)

    def join_cell_values(target_cells: DataFrame, cell_col: str) -> DataFrame:
        return join_null_safe(
            counts,
            F.broadcast(target_cells) if few_groups or not group_cols else target_cells,
            [*group_cols, cell_col],
        )

    return _search_quantiles(counts, join_cell_values, probabilities, group_cols)


def collect_quantiles(
    df: DataFrame, col_name: str, probabilities: Mapping[str, float]
) -> dict[str, float]:
    """Collect exact quantiles of a cached or stored DataFrame to the driver. Return an empty dict if it has no values.

    Each pass recounts only the cells around the target positions on a finer grid, until each has one distinct value.
    This takes two or three short passes for monetary amounts, five at most, and shuffles only the counts.
    """
    values = df.select(F.col(col_name).cast("double").alias("value")).filter(
        F.col("value").isNotNull()
    )
    cells, target_cells = [], []
    for cell_expr in (*map(_cell_index, _REFINEMENT_RESOLUTIONS), F.col("value")):
        in_target_cells = reduce(
            operator.or_,
            (F.col("value").between(*cell[:2]) for cell in target_cells),
            F.lit(not cells),
        )
        counts = (
            values.filter(in_target_cells)
            .groupBy(cell_expr)
            .agg(F.min("value"), F.max("value"), row_count())
        )
        cells = sorted(
            {*cells} - {*target_cells} | {cell[1:] for cell in counts.collect()}
        )
        if not cells:
            return {}
        cumulative_counts = list(accumulate(count for _, _, count in cells))
        positions = [
            (cumulative_counts[-1] - 1) * probability
            for probability in probabilities.values()
        ]
        target_cells = [
            cells[bisect_right(cumulative_counts, round_fn(pos))]
            for pos in positions
            for round_fn in (math.floor, math.ceil)
        ]
        if all(low == high for low, high, _ in target_cells):
            break

    def interpolate(low: float, high: float, fraction: float) -> float:
        if low == high:
            return low
        return (
            low + (high - low) * fraction
            if fraction < 0.5
            else high - (high - low) * (1 - fraction)
        )

    bounds = zip(probabilities, target_cells[::2], target_cells[1::2], positions)
    return {
        label: interpolate(lower[0], upper[0], position % 1)
        for label, lower, upper, position in bounds
    }


def compute_quantiles_by_step(
    df: DataFrame, col_name: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``(step, n, *probabilities)``, counting each row at every step from ``first_step`` to ``last_step``.

    The caller must bound the number of steps. Input rows are not exploded per step; only the coarse cells and the
    few values in the target cells are.
    """
    range_cols = ("first_step", "last_step")
    counts = _count_values(df, col_name, range_cols)
    cells = counts.groupBy(*range_cols, "coarse_cell").agg(
        F.sum("copies").alias("copies")
    )

    def join_cell_values(target_cells: DataFrame, cell_col: str) -> DataFrame:
        return join_null_safe(counts, F.broadcast(target_cells), [cell_col]).filter(
            F.col("step").between(*map(F.col, range_cols))
        )

    return _search_quantiles(
        cells.withColumn("step", F.explode(F.sequence(*range_cols))),
        join_cell_values,
        probabilities,
        ["step"],
    )


def _search_quantiles(
    counts: DataFrame,
    join_cell_values: Callable[[DataFrame, str], DataFrame],
    probabilities: Mapping[str, float],
    group_cols: Sequence[str],
) -> DataFrame:
    """Find quantiles by refining each group's coarse cell counts. ``join_cell_values`` joins target cells to values."""
    search_keys = (*group_cols, "probability")

    def refine_cells(cells: DataFrame, cell_col: str, subcell_col: str) -> DataFrame:
        target_cells = cells.filter(
            _covers_position((F.col("n") - 1) * F.col("probability"))
        ).drop("up_to")
        return _rank_subcells(
            join_cell_values(target_cells, cell_col), (*search_keys, "n"), subcell_col
        )

    ordered_window = Window.partitionBy(*search_keys).orderBy("coarse_cell")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    coarse_cells = (
        counts.groupBy(*group_cols, "coarse_cell")
        .agg(F.sum("copies").alias("copies"))
        .withColumn(
            "probability",
            F.explode(F.lit(sorted({float(p) for p in probabilities.values()}))),
        )
        .withColumns(
            {
                "n": F.sum("copies").over(full_window),
                "up_to": F.sum("copies").over(ordered_window),
            }
        )
        .transform(_with_rank_offset)
    )
    ranked = refine_cells(
        refine_cells(coarse_cells, "coarse_cell", "fine_cell"), "fine_cell", "value"
    )
    return ranked.groupBy(*group_cols).agg(
        F.coalesce(F.max("n"), F.lit(0)).alias("n"),
        *(
            _quantile_from_ranks(probability, F.col("n")).alias(label)
            for label, probability in probabilities.items()
        ),
    )


def with_small_group_quantiles(
    df: DataFrame,
    col_name: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str],
) -> DataFrame:
    """Add the group size ``n`` and the group's exact quantiles to every row, using a single shuffle.

    Each group is sorted in one task, so hot keys must be split off first. The values must not be null.
    """
    ordered_window = Window.partitionBy(*group_cols).orderBy(col_name)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "n": row_count().over(full_window),
            "_rank": F.row_number().over(ordered_window) - 1,
        }
    )

    def compute_quantile(probability: float) -> Column:
        position = (F.col("n") - 1) * probability
        adjacent_value = F.when(F.abs(F.col("_rank") - position) < 1, F.col(col_name))
        return _interpolate(
            F.min(adjacent_value).over(full_window),
            F.max(adjacent_value).over(full_window),
            position,
        )

    return ranked.withColumns(
        {label: compute_quantile(p) for label, p in probabilities.items()}
    ).drop("_rank")
