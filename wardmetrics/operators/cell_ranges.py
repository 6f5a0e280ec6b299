"""Compute the bounds that published values imply for the suppressed cells of a sheet of counts.

Totals that do not determine a cell may still bound it, since a suppressed count is at least 1. Any
other feasible sheet differs from the true one by a circulation in the bipartite graph of its lines
and columns, so a cell can vary by up to the maximum flow around it (Gusfield, 1988).

The maximum flow equals the capacity of the minimum cut. A cut is identified by its *source*
columns, as each line then independently takes the cheaper side. A sheet therefore needs one sum per
subset of columns, regardless of its number of lines, and no linear programme is solved.

Infinite capacity is represented as null, which propagates through ``+`` and is ignored by
``least``.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    getbit,
    isnull,
    least,
    lit,
    when,
    zeroifnull,
)

from wardmetrics.functions.reshape import explode_rows
from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import materialize


def compute_cell_ranges(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each suppressed cell's ``place``, ``measure``, and ``low`` and ``high`` bounds.

    Every integer between the bounds is feasible. ``high`` is null if there is no upper bound.

    Args:
        lines: One row per ``place`` (a struct of ``sheet`` and ``line``), with the true ``counts``
            and a ``hidden`` bitmask of the suppressed ones. ``line`` is null on the totals line.
        measures: The fields of ``counts`` in bit order, ending with the total.
    """
    columns = frozenset(range(len(measures)))
    cuts = [
        set(cut)
        for size in range(len(columns) + 1)
        for cut in combinations(columns, size)
    ]
    costs = [
        least(_sum_capacities("inward", cut), _sum_capacities("outward", columns - cut))
        for cut in cuts
    ]
    edges = materialize(
        _with_capacities(lines, measures).withColumn("shares", array(*costs))
    )

    def get_bounds(column: int) -> dict[str, object]:
        out_limits = [col("outward")[column]]
        in_limits = [col("inward")[column]]
        for cut_index, cut in enumerate(cuts):
            other_cost = col("others")[cut_index]
            if column in cut:
                out_limits.append(
                    other_cost + _sum_capacities("inward", cut - {column})
                )
            else:
                in_limits.append(
                    other_cost + _sum_capacities("outward", columns - cut - {column})
                )
        max_outflow = least(*out_limits)
        max_inflow = least(*in_limits)
        count = col("counts")[measures[column]]
        increases = _increases_with_outflow(column, measures)
        return dict(
            measure=measures[column],
            is_hidden=_is_suppressed(column),
            low=count - when(increases, max_inflow).otherwise(max_outflow),
            high=count + when(increases, max_outflow).otherwise(max_inflow),
        )

    cells = _with_other_line_totals(edges, len(cuts)).select(
        "place", explode_rows(*map(get_bounds, columns))
    )
    return cells.where("is_hidden").drop("is_hidden")


def _with_capacities(lines: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add the edge capacities from the line to each column (``outward``) and back (``inward``)."""
    outward, inward = [], []
    for column, measure in enumerate(measures):
        max_decrease = when(
            _is_suppressed(column), col("counts")[measure] - 1
        ).otherwise(0)
        max_increase = when(~_is_suppressed(column), 0)
        outward.append(
            when(_increases_with_outflow(column, measures), max_increase).otherwise(
                max_decrease
            )
        )
        inward.append(
            when(_increases_with_outflow(column, measures), max_decrease).otherwise(
                max_increase
            )
        )
    return lines.withColumns(
        {
            "sheet": col("place.sheet"),
            "outward": array(*outward),
            "inward": array(*inward),
        }
    )


def _with_other_line_totals(edges: DataFrame, num_cuts: int) -> DataFrame:
    """Add ``others``: for each cut, the sum of ``shares`` over the other lines of the sheet."""
    costs = [col("shares")[cut_index] for cut_index in range(num_cuts)]
    sheet_totals = edges.groupBy("sheet").agg(
        array(*[zeroifnull(F.sum(cost)) for cost in costs]).alias("limited"),
        array(*[count_if(cost.isNull()) for cost in costs]).alias("unlimited"),
    )
    other_costs = [
        when(
            col("unlimited")[cut_index] == cost.isNull().cast("long"),
            col("limited")[cut_index] - zeroifnull(cost),
        )
        for cut_index, cost in enumerate(costs)
    ]
    joined = lookup_join(edges, materialize(sheet_totals), ["sheet"], "inner")
    return joined.withColumn("others", array(*other_costs))


def _increases_with_outflow(column: int, measures: Sequence[str]) -> Column:
    """Return whether flow from line to column increases the cell.

    The total column and the totals line each flip the direction.
    """
    return isnull("place.line") == (column == len(measures) - 1)


def _is_suppressed(column: int) -> Column:
    return getbit("hidden", lit(column)) == 1


def _sum_capacities(capacity_col: str, columns: Iterable[int]) -> Column:
    return sum((col(capacity_col)[column] for column in columns), lit(0).cast("long"))
