"""Diff two snapshots of a table.

Both comparisons union the snapshots and aggregate instead of joining. This makes them null-safe,
and partial aggregation reduces even a heavily duplicated row to one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    col,
    count_if,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)


def count_differences(
    before: DataFrame, after: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare whole rows as multisets, so every added or removed duplicate counts.

    Returns ``rows_before``, ``rows_after``, ``removed_rows`` and ``added_rows`` grouped by ``by``.
    Without ``by`` the result has one row, even for empty tables. Tables that are already
    co-partitioned on some of their columns are compared without shuffling their rows.
    """
    aliases = {name: f"_{index}" for index, name in enumerate(before.columns)}
    columns = [col(name).alias(alias) for name, alias in aliases.items()]
    unioned = before.select(*columns, lit(True).alias("is_old"))
    unioned = unioned.union(after.select(*columns, lit(False)))
    row_counts = unioned.groupBy(*aliases.values()).agg(
        count_if("is_old").alias("times_before"), count_if(_new()).alias("times_after")
    )
    old_count = col("times_before")
    new_count = col("times_after")
    counts = {
        "rows_before": old_count,
        "rows_after": new_count,
        "removed_rows": greatest(old_count - new_count, lit(0)),
        "added_rows": greatest(new_count - old_count, lit(0)),
    }
    groups = row_counts.groupBy(*[col(aliases[name]).alias(name) for name in by])
    return groups.agg(
        *[zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()]
    )


def find_changed_keys(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the values of a unique ``key`` whose rows differ between the snapshots.

    ``change`` is ``inserted``, ``deleted`` or ``updated``; ``before`` and ``after`` hold the rows.
    """
    value_cols = [name for name in before.columns if name not in key]

    def get_row(side: Column) -> Column:
        aggs = {
            name: any_value(when(side, col("row")[name]), True) for name in value_cols
        }
        columns = [aggs.get(name, col(name)).alias(name) for name in before.columns]
        return when(bool_or(side), struct(*columns))

    old, new = col("before"), col("after")
    change = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        _union_snapshots(before, after)
        .select("*", *_fields(key))
        .groupBy(*key)
        .agg(get_row(col("is_old")).alias("before"), get_row(_new()).alias("after"))
        .where(~old.eqNullSafe(new))
        .select(*key, change.alias("change"), "before", "after")
    )


def _union_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    row = struct(*before.columns).alias("row")
    old_rows = before.select(row, lit(True).alias("is_old"))
    return old_rows.union(after.select(row, lit(False)))


def _new() -> Column:
    return ~col("is_old")


def _fields(names: Sequence[str]) -> list[Column]:
    return [col("row")[name].alias(name) for name in names]
