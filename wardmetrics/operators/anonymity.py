"""Partition rows into minimal equivalence classes of at least ``k`` subjects (k-anonymity).

This is strict Mondrian partitioning (LeFevre, DeWitt and Ramakrishnan, 2006), counting distinct
subjects rather than rows. A subject is on the lower side of a split if their minimum value is, and
on the upper side if their maximum is. The split points that leave ``k`` subjects on both sides
therefore range from the ``k``-th smallest minimum to just below the ``k``-th largest maximum.

Each value is replaced by its *position*, the number of rows with a lower value, which makes
quasi-identifiers (QIs) of any type comparable. A class is split on the QI with the widest range of
positions, as close to the midpoint as allowed. Every split either halves a range or rules out
further splits on that QI, so the depth is logarithmic.

Spark splits all large classes together, level by level. Each level only scans the rows and adds one
split per large class to the tree that assigns rows to classes. The rows are shuffled once, when
every class is small enough to be finished in a single task. The distributed and in-memory phases
use the same rule, so the classes do not depend on which phase split them.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    grouping,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from wardmetrics.operators.histories import Histories, sum_before
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import lookup_join
from wardmetrics.operators.tasks import ship_library
from wardmetrics.storage.scratch import materialize, materialize_and_clean_up, release

# Maximum number of points (one per row) that a single task partitions in memory.
POINTS_PER_TASK = 100_000

# The splits of one level: class ID -> (QI index, last position on the lower side).
type _Cuts = Mapping[int, tuple[int, int]]


def generalise(
    df: DataFrame,
    qi_cols: Sequence[str],
    subject_col: str,
    min_subjects: int,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Add each quasi-identifier's range in the row's class, as ``<col>_low`` and ``<col>_high``.

    Nulls sort first. ``class_rows`` and ``class_subjects`` give the size of the class. Every class
    has at least ``min_subjects`` distinct values of the non-null ``subject_col``, any two classes
    have disjoint ranges in some QI, and none can be split further. The result is empty if the whole
    input has too few subjects. ``df`` is read three times.
    """
    if df.select(subject_col).distinct().limit(min_subjects).count() < min_subjects:
        df = df.limit(0)

    def build_points() -> DataFrame:
        return _with_positions(df, qi_cols)

    def anonymise(group: pa.Table) -> pa.Table:
        return _anonymise_class(group, qi_cols, subject_col, min_subjects)

    points = materialize_and_clean_up(df.sparkSession, build_points)
    points = points.withColumn("subject", col("row")[subject_col])
    levels, unsplit_ids = _split_large_classes(
        points, min_subjects, len(qi_cols), points_per_task
    )
    assigned = _assign_classes(points, levels)
    is_unsplit = col("class").isin(unsplit_ids)

    # Wrap values in a struct so that null sorts first instead of being ignored by min and max.
    values = {qi: struct(col("row")[qi].alias("value")) for qi in qi_cols}
    unsplit = assigned.where(is_unsplit)
    stats = unsplit.groupBy("class").agg(
        *[
            agg_fn(value)["value"].alias(f"{qi}_{suffix}")
            for qi, value in values.items()
            for suffix, agg_fn in (("low", F.min), ("high", F.max))
        ],
        count("*").alias("class_rows"),
        count_distinct("subject").alias("class_subjects"),
    )
    stat_cols = stats.columns[1:]
    unsplit = lookup_join(unsplit, materialize(stats), ["class"], "inner").select(
        "row", *stat_cols
    )

    ship_library(df.sparkSession.sparkContext)
    groups = assigned.where(~is_unsplit).select("class", "cell", "row").groupBy("class")
    return (
        groups.applyInArrow(anonymise, unsplit.schema)
        .union(unsplit)
        .select("row.*", *stat_cols)
    )


def _with_positions(df: DataFrame, qi_cols: Sequence[str]) -> DataFrame:
    """Return each ``row`` as a struct, with the array of its QI positions in ``cell``."""
    names = [f"trait_{index}" for index in range(len(qi_cols))]
    values = [col(qi).alias(name) for qi, name in zip(qi_cols, names, strict=True)]
    points = df.select(*values, struct("*").alias("row"))
    qi_index = array_position(array(*map(grouping, names)), 0) - 1
    counts = points.groupingSets([[name] for name in names], *names)
    counts = materialize(counts.agg(qi_index.alias("trait"), count("*").alias("count")))
    ordered_counts = Histories.of(counts, ["trait"], names)
    positions = materialize(ordered_counts.scan(at=sum_before("count")).rows)
    for index, name in enumerate(names):
        lookup = positions.where(col("trait") == index)
        lookup = lookup.select(
            struct(name).alias("value"), col("at").alias(f"at_{index}")
        )
        points = lookup_join(
            points.withColumn("value", struct(name)), lookup, ["value"], "inner"
        )
    return points.select(
        "row", array(*[f"at_{i}" for i in range(len(names))]).alias("cell")
    )


def _split_large_classes(
    points: DataFrame, k: int, num_qis: int, points_per_task: int
) -> tuple[list[_Cuts], list[int]]:
    """Return the splits of each level and the IDs of oversized classes that cannot be split."""
    levels, unsplit_ids = [], []
    while True:
        assigned = _assign_classes(points, levels).where(
            ~col("class").isin(unsplit_ids)
        )
        large = materialize(_find_large_classes(assigned, k, num_qis, points_per_task))
        best = (
            []
            if large.isEmpty()
            else _find_best_splits(assigned, large, k, num_qis).collect()
        )
        release(large)
        unsplit_ids += [class_id for class_id, _, cut in best if cut is None]
        splits = {
            class_id: (qi, cut) for class_id, qi, cut in sorted(best) if cut is not None
        }
        if not splits:
            return levels, unsplit_ids
        levels.append(splits)


def _assign_classes(points: DataFrame, levels: Sequence[_Cuts]) -> DataFrame:
    """Add each point's ``class`` ID. The lower side of a split keeps its parent's ID."""
    points, next_id = points.withColumn("class", lit(0)), 1
    for splits in levels:
        # For a class without a split, both branches map back to its own ID.
        rules = np.array([(0, 0, class_id) for class_id in range(next_id)])
        rules[list(splits)] = [
            (*cut, upper) for upper, cut in enumerate(splits.values(), next_id)
        ]
        qi_index, cut, upper = (get(lit(column), "class") for column in rules.T)
        new_id = when(get("cell", qi_index.cast("int")) > cut, upper.cast("int"))
        points, next_id = points.withColumn(
            "class", new_id.otherwise(col("class"))
        ), next_id + len(splits)
    # The generator blocks predicate pushdown. A pushed filter would grow fourfold with each level.
    return points.withColumn("class", explode(array("class")))


def _signed_positions(num_qis: int) -> list[Column]:
    """Return a point's positions followed by their negations, so ``min`` also finds the maxima."""
    positions = [col("cell")[index] for index in range(num_qis)]
    return [*positions, *[-position for position in positions]]


def _find_large_classes(
    points: DataFrame, k: int, num_qis: int, points_per_task: int
) -> DataFrame:
    """Return each oversized ``class`` with its ``bounds``, one per signed position.

    Subjects are hashed into ``k`` buckets and a bound is the largest of the bucket minima, so at
    least ``k`` subjects are at or below it. ``bounds`` is null if a bucket is empty, which happens
    only in a class with few subjects.
    """
    signed = {
        f"end_{index}": pos for index, pos in enumerate(_signed_positions(num_qis))
    }
    buckets = points.groupBy("class", pmod(xxhash64("subject"), lit(k))).agg(
        count("*").alias("points"),
        *[F.min(pos).alias(name) for name, pos in signed.items()],
    )
    bounds = when(count("*") == k, array(*map(F.max, signed)))
    sizes = buckets.groupBy("class").agg(
        F.sum("points").alias("points"), bounds.alias("bounds")
    )
    return sizes.where(col("points") > points_per_task).drop("points")


def _find_best_splits(
    points: DataFrame, large: DataFrame, k: int, num_qis: int
) -> DataFrame:
    """Return the best QI index (``trait``) and split point (``cut``) for each ``class``.

    ``cut`` is the last position on the lower side, or null if there is no valid split. Only the few
    subjects outside a bound are ranked. Any remaining ranks are padded with the bound itself.
    """
    outside = [
        pos < col("bounds")[index]
        for index, pos in enumerate(_signed_positions(num_qis))
    ]
    tails = lookup_join(points, large, ["class"], "inner")
    tails = tails.where(reduce(operator.or_, outside, isnull("bounds")))
    extrema = tails.groupBy("class", "subject").agg(
        array(*map(F.min, _signed_positions(num_qis))).alias("ends")
    )
    padding = large.select("class", explode(array_repeat("bounds", k)))
    extrema = extrema.select("class", "ends").union(padding)
    extrema = extrema.select("class", posexplode("ends").alias("end", "at"))
    top_k = get_top_rows(extrema, ["class", "end"], ["at"], k)

    is_low = col("end") < num_qis
    position = col("at")
    lows = when(is_low, position)
    highs = when(~is_low, -position)
    min_cut, max_cut = F.max(lows), F.min(highs) - 1
    midpoint = shiftright(F.min(lows) + F.max(highs), 1)
    candidates = top_k.groupBy("class", (col("end") % num_qis).alias("trait")).agg(
        (F.max(highs) - F.min(lows)).alias("spread"),
        when(min_cut <= max_cut, least(greatest(midpoint, min_cut), max_cut)).alias(
            "cut"
        ),
    )
    best = get_top_rows(candidates, ["class"], [isnull("cut"), desc("spread"), "trait"])
    return best.select("class", "trait", "cut")


def _anonymise_class(
    group: pa.Table, qi_cols: Sequence[str], subject_col: str, k: int
) -> pa.Table:
    """Fully partition one class and add the final class's ranges and size to each ``row``."""
    rows = group["row"].combine_chunks()
    points = group["cell"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
    subject_ids = rows.field(subject_col).dictionary_encode().indices.to_numpy()
    class_ids = _assign_classes_in_memory(points, subject_ids, k)

    order = np.lexsort((subject_ids, class_ids))
    is_class_start = np.diff(class_ids[order], prepend=-1) != 0
    is_subject_start = is_class_start | (np.diff(subject_ids[order], prepend=-1) != 0)
    class_starts = np.flatnonzero(is_class_start)
    class_idx = np.cumsum(is_class_start) - 1
    columns = {"row": rows.take(order)}
    for qi, positions in zip(qi_cols, points[order].T, strict=True):
        for suffix, ufunc in (("low", np.minimum), ("high", np.maximum)):
            extreme_idx = ufunc.reduceat(
                positions * len(group) + order, class_starts
            ) % len(group)
            columns[f"{qi}_{suffix}"] = rows.field(qi).take(extreme_idx[class_idx])
    columns["class_rows"] = np.bincount(class_idx)[class_idx]
    columns["class_subjects"] = np.bincount(class_idx[is_subject_start])[class_idx]
    return pa.table(columns)


def _assign_classes_in_memory(
    points: np.ndarray, subject_ids: np.ndarray, k: int
) -> np.ndarray:
    """Return each point's class ID, splitting level by level as ``_find_best_splits`` would."""
    class_ids = np.zeros(len(points), np.int64)
    next_id = 1
    # Indices of the points in classes that may still be split, sorted by class and then subject.
    active = np.argsort(subject_ids, kind="stable")
    while len(active):
        is_class_start = np.diff(class_ids[active], prepend=-1) != 0
        is_subject_start = is_class_start | (
            np.diff(subject_ids[active], prepend=-1) != 0
        )
        best_qis, cuts = _find_splits_in_memory(
            points[active], is_class_start, is_subject_start, k
        )
        class_idx = np.cumsum(is_class_start) - 1
        active = active[cuts[class_idx] >= 0]
        class_idx = class_idx[cuts[class_idx] >= 0]
        is_upper = points[active, best_qis[class_idx]] > cuts[class_idx]
        class_ids[active] = next_id + 2 * class_idx + is_upper
        next_id += 2 * len(cuts)
        active = active[np.argsort(class_ids[active], kind="stable")]
    return class_ids


def _find_splits_in_memory(
    points: np.ndarray, is_class_start: np.ndarray, is_subject_start: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each class's best QI index and split point. The split point is -1 if there is none."""
    class_starts = np.flatnonzero(is_class_start[is_subject_start])
    subject_classes = np.cumsum(is_class_start[is_subject_start])

    def get_min_and_kth(extrema: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = subject_classes * (np.ptp(extrema) + 1)
        ordered = np.column_stack(
            [np.sort(column + offsets) - offsets for column in extrema.T]
        )
        return ordered[class_starts], ordered[class_starts + k - 1]

    min_per_subject = partial(
        np.minimum.reduceat, indices=np.flatnonzero(is_subject_start)
    )
    low, kth_low = get_min_and_kth(min_per_subject(points))
    high, kth_high = np.negative(get_min_and_kth(min_per_subject(-points)))
    cuts = np.where(
        kth_low < kth_high, np.clip((low + high) // 2, kth_low, kth_high - 1), -1
    )
    best_qis = np.where(kth_low < kth_high, high - low, -1).argmax(axis=1)
    return best_qis, cuts[np.arange(len(best_qis)), best_qis]
