"""Case-control matching that avoids joining each case to all of its candidate controls.

Within a group, controls are sorted by value and each is assigned a sequential *slot*. Cases with a
given value are eligible for a contiguous range of slots. The number of matches and their starting
slot are computed from per-value counts alone. Each unit then derives its slot from its rank among
units with the same value, so matching reduces to an equi-join on a unique key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count_if,
    element_at,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardmetrics.operators.histories import Histories, position
from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import materialize

_FROM_FIRST = Window.unboundedPreceding
_TO_LAST = Window.unboundedFollowing


def match_within_caliper(
    units: DataFrame,
    id_col: str,
    is_case_col: str,
    group_cols: Sequence[str],
    value_col: str,
    caliper: int,
) -> DataFrame:
    """Return the cases in ``units``, each with its matched ``control`` row as a struct, or null.

    Pairs match exactly on ``group_cols`` (null-safe) and differ by at most ``caliper`` in the
    integer ``value_col``. Matching is without replacement and maximises each group's number of
    pairs, ``group_pairs``; ``group_controls`` is its number of controls. If every value in a group
    has enough controls, its pairs have equal values, so an unneeded caliper adds no bias.

    Ties in value are ordered by a hash of the unique ``id_col``, which is pseudorandom but
    deterministic across runs. ``value_col`` must be non-null and low-cardinality, such as a year.
    ``units`` is read three times.
    """
    if caliper < 0:
        raise ValueError("The caliper cannot be negative")
    keyed_units = units.select(
        struct(*group_cols).alias("group"),
        col(value_col).cast("long").alias("value"),
        col(is_case_col).alias("is_case"),
        xxhash64(id_col).alias("lot"),
        col(id_col).alias("identifier"),
        struct("*").alias("unit"),
    )
    allocation = materialize(
        _centre_slots(_with_paired_counts(_compute_slot_ranges(keyed_units, caliper)))
    )

    def rank_units(condition: Column) -> DataFrame:
        units_by_value = Histories.of(
            keyed_units.where(condition), ["group", "value"], ["lot", "identifier"]
        )
        return lookup_join(
            units_by_value.scan(rank=position()).rows,
            allocation,
            ["group", "value"],
            "inner",
        )

    rank = col("rank")
    # Unmatched cases get negative slots, which match no control and avoid skew on one join key.
    slot = when(rank <= col("paired"), col("start") + rank).otherwise(-rank)
    cases = rank_units(col("is_case")).withColumn("slot", slot)
    controls = rank_units(~col("is_case")).select(
        "group", (col("own") + rank).alias("slot"), col("unit").alias("control")
    )
    pairs = cases.join(controls, ["group", "slot"], "left")
    return pairs.select("unit.*", "control", "group_controls", "group_pairs")


def _compute_slot_ranges(keyed_units: DataFrame, caliper: int) -> DataFrame:
    """Count ``cases`` and ``controls`` per group and value, and compute their slot offsets.

    Cases are eligible for the slots in ``(first, last]``. Controls with exactly the same value
    start after slot ``own``.
    """
    window = Window.partitionBy("group").orderBy("value")

    def count_controls_up_to(offset: int) -> Column:
        return zeroifnull(
            F.sum("controls").over(window.rangeBetween(_FROM_FIRST, offset))
        )

    counts = keyed_units.groupBy("group", "value").agg(
        count_if("is_case").alias("cases"), count_if(~col("is_case")).alias("controls")
    )
    offsets = {"first": -caliper - 1, "own": -1, "last": caliper}
    return counts.withColumns(
        {name: count_controls_up_to(offset) for name, offset in offsets.items()}
    )


def _with_paired_counts(slot_ranges: DataFrame) -> DataFrame:
    """Add ``paired``, the number of matched cases per value in a maximum matching.

    Slot ranges start and end in the same order, so greedily assigning each value the earliest free
    slots is optimal (Glover, 1967).
    """

    def allocate_slots(acc: Column, entry: Column) -> Column:
        start = greatest(element_at(acc, -1), entry["first"])
        return array_append(acc, least(start + entry["cases"], entry["last"]))

    entries = collect_list(struct("value", "cases", "controls", "first", "own", "last"))
    end_slots, index = col("used"), col("place")
    num_pairs = end_slots[index + 1] - greatest(end_slots[index], "entry.first")
    return (
        slot_ranges.groupBy("group")
        .agg(sort_array(entries).alias("values"))
        .withColumn(
            "used", aggregate("values", lit([0]).cast("array<long>"), allocate_slots)
        )
        .select("group", "used", posexplode("values").alias("place", "entry"))
        .select("group", "entry.*", num_pairs.alias("paired"))
    )


def _centre_slots(counts: DataFrame) -> DataFrame:
    """Add each value's ``start`` offset, as close as possible to its exact-match controls.

    The cumulative number of skipped slots cannot decrease as values increase. Each value therefore
    skips the maximum preferred by itself or any earlier value, capped so all later values still
    fit.
    """
    window = Window.partitionBy("group").orderBy("value")
    full_window = window.rowsBetween(_FROM_FIRST, _TO_LAST)
    num_pairs = col("paired")
    prior_pairs = col("taken")
    shortfall = greatest(num_pairs - col("controls"), lit(0))
    # For an odd shortfall, half the values (by hash) take the extra control from below, half above.
    from_below = shiftright(shortfall + pmod(xxhash64("group", "value"), lit(2)), 1)
    preferred_start = greatest(col("own") - from_below, "first")
    preferred_skip = F.max(when(num_pairs > 0, preferred_start - prior_pairs)).over(
        window.rowsBetween(_FROM_FIRST, 0)
    )
    max_skip = F.min(col("last") - num_pairs - prior_pairs).over(
        window.rowsBetween(0, _TO_LAST)
    )
    return counts.withColumn(
        "taken", zeroifnull(F.sum(num_pairs).over(window.rowsBetween(_FROM_FIRST, -1)))
    ).select(
        "group",
        "value",
        "own",
        "paired",
        (prior_pairs + least(preferred_skip, max_skip)).alias("start"),
        F.sum("controls").over(full_window).alias("group_controls"),
        F.sum(num_pairs).over(full_window).alias("group_pairs"),
    )
