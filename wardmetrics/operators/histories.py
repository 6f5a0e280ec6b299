"""Skew-tolerant window functions over ordered groups of any size.

A plain window sorts each group in one task. That is the cheapest plan for ordinary groups, so they
use it: all the steps of a ``Histories`` share one shuffle and one sort. The rows of a hot key are
instead range-partitioned into consecutive slices. Each slice is scanned independently and then
corrected with a *carry* from the other slices, computed from one summary row per slice::

    stays = (
        Histories.of(stays, key=["patient_id"], order=["admit_date", "stay_id"])
        .scan(seq=position(), last_discharge=previous("discharge_date"))
        .rows
    )
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from wardmetrics.operators.skew import HotKeys
from wardmetrics.storage.scratch import materialize

_SLICE = "_slice"
# A row ID that increases monotonically in sort order.
_SORT_KEY = "_place"


@dataclass(frozen=True)
class Scan:
    """A window function, decomposed so that it can be computed slice by slice.

    ``over(window)`` is the function itself, and ``summary`` is the aggregate of one slice.
    ``carry(summary, window)`` runs over the summaries of a group, and ``stitch(local, carried,
    window)`` combines a row's slice-local value with the carry to produce its final value.
    """

    over: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    stitch: Callable[[Column, Column, WindowSpec], Column]


@dataclass(frozen=True)
class Histories:
    """Rows in ordered groups, with ordinary keys in ``whole`` and hot-key slices in ``sliced``."""

    key: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> "Histories":
        """Group ``df`` by ``key`` and sort each group by ``order``, ascending with nulls first.

        Ties are ordered arbitrarily. ``hot`` may be detected on a subset of the key and on a
        cheaper upstream table; if it is omitted, ``df`` is sampled. If there are hot keys, ``df``
        is evaluated twice: eagerly for the hot keys, and lazily for the rest.
        """
        hot = HotKeys.find(df, *key) if hot is None else hot
        if not hot:
            return cls(key, order, df)

        # Row IDs let even exact duplicates be split across slices. Both the IDs and the range
        # bounds are non-deterministic, so each is materialized before it is used.
        row_id = monotonically_increasing_id()
        with_ids = materialize(df.where(hot.matches).withColumn(_SORT_KEY, row_id))
        ranges = with_ids.repartitionByRange(hot.pieces, *key, *order, _SORT_KEY)
        ranges = ranges.sortWithinPartitions(*order)
        sliced = materialize(
            ranges.withColumns({_SLICE: spark_partition_id(), _SORT_KEY: row_id})
        )
        # Hot rows compress so well that Spark would otherwise coalesce their partitions again.
        return cls(
            key,
            order,
            df.where(~hot.matches),
            sliced.repartitionById(hot.pieces, _SLICE),
        )

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE, _SORT_KEY))

    def where(self, condition: Column | str) -> "Histories":
        """Filter rows. Later scans only see the rows that match ``condition``."""
        return self._each(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Histories":
        """Add columns from row-level expressions. The key and order columns must not change."""
        return self._each(lambda df: df.withColumns(columns))

    def scan(self, **scans: Scan) -> "Histories":
        """Add one column per scan."""
        window = Window.partitionBy(*self.key).orderBy(*self.order)
        whole = self.whole.withColumns(
            {name: scan.over(window) for name, scan in scans.items()}
        )
        sliced = None if self.sliced is None else self._scan_slices(scans)
        return replace(self, whole=whole, sliced=sliced)

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> "Histories":
        sliced = None if self.sliced is None else transform(self.sliced)
        return replace(self, whole=transform(self.whole), sliced=sliced)

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_key = [_SLICE, *self.key]
        slice_window = Window.partitionBy(*slice_key).orderBy(_SORT_KEY)
        key_window = Window.partitionBy(*self.key).orderBy(_SLICE)
        carried = {f"_carried_{name}": scan for name, scan in scans.items()}

        carry_df = materialize(
            self.sliced.groupBy(*slice_key)
            .agg(*[scan.summary.alias(name) for name, scan in carried.items()])
            .select(
                struct(*slice_key).alias("_piece"),
                *[
                    scan.carry(col(name), key_window).alias(name)
                    for name, scan in carried.items()
                ],
            )
        )
        output_cols = {
            name: scan.stitch(
                scan.over(slice_window), col(f"_carried_{name}"), slice_window
            )
            for name, scan in scans.items()
        }
        joined = self.sliced.join(carry_df, struct(*slice_key) == col("_piece"), "left")
        return joined.withColumns(output_cols).drop("_piece", *carried)


def position() -> Scan:
    """Compute the 1-based row number within each group."""
    return Scan(
        over=lambda window: row_number().over(window).cast("long"),
        summary=count("*"),
        carry=_sum_preceding,
        stitch=lambda local, carried, window: local + carried,
    )


def previous(value: Column | str) -> Scan:
    """Get the previous row's value (``lag``), or null on the first row."""
    return _adjacent_row_scan(value, lag, max_by)


def following(value: Column | str) -> Scan:
    """Get the next row's value (``lead``), or null on the last row."""
    return _adjacent_row_scan(value, lead, min_by)


def sum_before(value: Column | str) -> Scan:
    """Sum the non-null values of all preceding rows, giving 0 if there are none."""
    return Scan(
        over=lambda window: _sum_preceding(value, window),
        summary=F.sum(value),
        carry=_sum_preceding,
        stitch=lambda local, carried, window: local + carried,
    )


def count_before(condition: Column) -> Scan:
    """Count the preceding rows that match ``condition``."""
    return sum_before(condition.cast("int"))


def max_before(value: Column | str) -> Scan:
    """Get the maximum non-null value of all preceding rows, or null if there is none."""
    return Scan(
        over=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        stitch=lambda local, carried, window: greatest(local, carried),
    )


def last_known(value: str) -> Scan:
    """Get the last non-null value before the current row."""

    def get_last_non_null(column: Column | str, window: WindowSpec) -> Column:
        return last(column, ignorenulls=True).over(_preceding_frame(window))

    return Scan(
        over=lambda window: get_last_non_null(value, window),
        summary=max_by(value, when(isnotnull(value), col(_SORT_KEY))),
        carry=get_last_non_null,
        stitch=lambda local, carried, window: coalesce(local, carried),
    )


def count_in_group(condition: Column) -> Scan:
    """Count the rows in the whole group that match ``condition``."""
    return Scan(
        over=lambda window: count(when(condition, 1)).over(_unbounded_frame(window)),
        summary=count(when(condition, 1)),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        stitch=lambda local, carried, window: carried,
    )


def _adjacent_row_scan(
    value: Column | str, offset_fn: Callable, boundary_agg: Callable
) -> Scan:
    def apply_carry(local: Column, carried: Column, window: WindowSpec) -> Column:
        return when(offset_fn(_SORT_KEY).over(window).isNotNull(), local).otherwise(
            carried
        )

    return Scan(
        over=lambda window: offset_fn(value).over(window),
        summary=boundary_agg(value, _SORT_KEY),
        carry=lambda summary, window: offset_fn(summary).over(window),
        stitch=apply_carry,
    )


def _sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(F.sum(value).over(_preceding_frame(window)), lit(0))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
