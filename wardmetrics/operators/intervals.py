"""Operators on closed date intervals, stored in the columns ``start_date`` and ``end_date``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from wardmetrics.functions.dates import (
    explode_date_range,
    first_day_of_year,
    last_day_of_year,
)
from wardmetrics.functions.reshape import explode_rows
from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import materialize

# Keys with up to this many intervals use a plain range join; larger keys use a block lookup.
MAX_COMPARED_INTERVALS = 32


def clip(intervals: DataFrame, min_date: Column, max_date: Column) -> DataFrame:
    """Clip intervals to ``[min_date, max_date]`` and drop those outside that range.

    Intervals with null or reversed dates are also dropped.
    """
    is_valid = col("start_date") <= col("end_date")
    clipped = {
        "start_date": greatest("start_date", min_date),
        "end_date": least("end_date", max_date),
    }
    return intervals.where(is_valid).withColumns(clipped).where(is_valid)


def versions_to_intervals(
    versions: DataFrame, key: Sequence[str], value_col: str, final_date: Column
) -> DataFrame:
    """Convert dated versions into one interval per run of unchanged ``value_col`` for each key.

    A key must have at most one version per ``start_date``. Its last interval ends on
    ``final_date``.
    """
    window = Window.partitionBy(*key).orderBy("start_date")
    has_changed = ~struct(value_col).eqNullSafe(lag(struct(value_col)).over(window))
    changes = (
        versions.withColumn("_changed", has_changed).where("_changed").drop("_changed")
    )
    day_before_next_start = date_sub(lead("start_date").over(window), 1)
    return changes.withColumn("end_date", coalesce(day_before_next_start, final_date))


def split_by_year(intervals: DataFrame, year_col: str) -> DataFrame:
    """Split valid intervals at calendar year boundaries and add the year as ``year_col``."""
    years = explode(sequence(year("start_date"), year("end_date")))
    return clip(
        intervals.withColumn(year_col, years),
        first_day_of_year(col(year_col)),
        last_day_of_year(col(year_col)),
    )


def remove_overlaps(intervals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return non-overlapping intervals that cover the same days for each key.

    Only the longest interval per start date matters, so each window partition has at most one row
    per calendar day.
    """
    window = Window.partitionBy(*key).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*key, "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .withColumn("start_date", greatest("start_date", date_add(prev_max_end, 1)))
        .where(col("start_date") <= col("end_date"))
    )


def count_per_day(
    intervals: DataFrame, group_cols: Sequence[str], date_col: str, count_col: str
) -> DataFrame:
    """Count the intervals covering each day, per group. Days with a zero count are omitted.

    Each interval emits +1 on its start date and -1 on the day after its end date. These deltas are
    summed before the shuffle, so the cost does not grow with interval length, and a group's
    running total processes at most one row per calendar day regardless of group size.
    """
    deltas = explode_rows(
        dict(_since=col("start_date"), _change=1),
        dict(_since=date_add("end_date", 1), _change=-1),
    )
    window = Window.partitionBy(*group_cols).orderBy("_since")
    running_counts = (
        intervals.select(*group_cols, deltas)
        .groupBy(*group_cols, "_since")
        .agg(F.sum("_change").alias("_change"))
        .withColumns(
            {
                count_col: F.sum("_change").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_until": date_sub(lead("_since").over(window), 1),
            }
        )
    )
    dates = explode_date_range(col("_since"), col("_until")).alias(date_col)
    return running_counts.where(col(count_col) > 0).select(
        *group_cols, dates, count_col
    )


def summarise_period_activity(
    periods: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    start_col: str,
    period_days: int,
) -> DataFrame:
    """Summarise intervals over the ``period_days`` days from each distinct key and ``start_col``.

    ``begun`` counts the key's intervals that start in the period, and ``covered_days`` counts the
    period's days covered by at least one interval. Intervals must be valid. Both metrics are
    differences of per-key running totals over at most one row per day, which avoids joining periods
    to intervals.
    """
    deltas = explode_rows(
        dict(_day=col("start_date"), _begun=1, _change=1, _asked=False),
        dict(_day=date_add("end_date", 1), _begun=0, _change=-1, _asked=False),
    )
    period_bounds = explode_rows(
        dict(_day=col(start_col), _begun=0, _change=0, _asked=True),
        dict(_day=date_add(start_col, period_days), _begun=0, _change=0, _asked=False),
    )
    window = Window.partitionBy(*key).orderBy("_number")

    def sum_over_period(value_col: str) -> Column:
        before_start = window.rangeBetween(Window.unboundedPreceding, -1)
        through_end = window.rangeBetween(Window.unboundedPreceding, period_days - 1)
        return F.sum(value_col).over(through_end) - zeroifnull(
            F.sum(value_col).over(before_start)
        )

    is_covered = F.sum("_change").over(window) > 0
    days_to_next = datediff(lead("_day").over(window), "_day")
    return (
        intervals.select(*key, deltas)
        .union(periods.select(*key, period_bounds))
        .groupBy(*key, "_day")
        .agg(
            *[F.sum(c).alias(c) for c in ("_begun", "_change")],
            bool_or("_asked").alias("_asked")
        )
        .withColumn("_number", unix_date("_day"))
        .withColumn("_covered", when(is_covered, days_to_next).otherwise(0))
        .withColumns(
            {
                "begun": sum_over_period("_begun"),
                "covered_days": sum_over_period("_covered"),
            }
        )
        .where("_asked")
        .select(
            *key, col("_day").alias(start_col), "begun", col("covered_days").cast("int")
        )
    )


def min_over_covering_intervals(
    dates: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    date_col: str,
    value_col: str,
    max_compared: int = MAX_COMPARED_INTERVALS,
) -> DataFrame:
    """Return the minimum ``value_col`` of the intervals covering each key and date in ``dates``.

    Uncovered dates are omitted. ``dates`` must have no duplicates, and ``intervals`` must be a
    materialized table of valid intervals. Hot keys, with more than ``max_compared`` intervals, are
    pre-aggregated to the minimum per aligned block of 1, 2, 4, ... days. Each date then joins to
    the few blocks that contain it, regardless of the number of intervals.
    """
    max_length = F.max(datediff("end_date", "start_date") + 1)
    key_stats = intervals.groupBy(*key).agg(
        count("*").alias("_size"), max_length.alias("_longest")
    )
    hot_keys = materialize(key_stats.where(col("_size") > max_compared))
    (max_length,) = hot_keys.agg(F.max("_longest")).first()

    def join_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, hot_keys.select(*key), key, how)

    non_hot_intervals = (
        intervals if max_length is None else join_hot_keys(intervals, "left_anti")
    )
    covers_date = col(date_col).between(col("start_date"), col("end_date"))
    matches = (
        dates.join(non_hot_intervals, list(key))
        .where(covers_date)
        .select(*key, date_col, value_col)
    )
    if max_length is not None:
        levels = range(max_length.bit_length())
        interval_blocks = explode(
            array(*[block for level in levels for block in _boundary_blocks(level)])
        )
        blocks = join_hot_keys(intervals, "left_semi").withColumn(
            "_block", interval_blocks
        )
        blocks = blocks.dropna(subset="_block")
        block_mins = blocks.groupBy(*key, "_block").agg(
            F.min(value_col).alias(value_col)
        )
        date_blocks = [
            _block(level, shiftright(unix_date(date_col), level)) for level in levels
        ]
        probes = join_hot_keys(dates, "left_semi").withColumn(
            "_block", explode(array(*date_blocks))
        )
        matches = matches.union(
            probes.join(block_mins, [*key, "_block"]).select(*key, date_col, value_col)
        )
    return matches.groupBy(*key, date_col).agg(F.min(value_col).alias(value_col))


def _boundary_blocks(level: int) -> list[Column]:
    """Return the IDs of the first and last aligned ``2**level``-day blocks inside an interval.

    Both are null if no block fits. Across all levels, these blocks cover the interval.
    """
    first = shiftright(unix_date("start_date") - 1, level) + 1
    last = shiftright(unix_date("end_date") + 1, level) - 1
    return [when(first <= last, _block(level, index)) for index in (first, last)]


def _block(level: int, index: Column) -> Column:
    return index.cast("long") * 64 + level
