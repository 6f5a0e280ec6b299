"""Null-safe predicates, conditional expressions and conditional aggregates."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    lit,
    try_element_at,
    when,
)


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return holds(reduce(operator.or_, conditions, lit(False)))


def is_in(value: Column, values: Iterable[object]) -> Column:
    return holds(value.isin(list(values)))


def lookup(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    literals = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*literals), key)


def concat_matching_labels(**conditions: Column) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none."""
    return concat_ws(",", *[when(cond, label) for label, cond in conditions.items()])


def first_matching_label(default: str, **conditions: Column) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    return coalesce(
        *[when(cond, label) for label, cond in conditions.items()], lit(default)
    )


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, counting other rows as 0."""
    return F.sum(when(condition, value).otherwise(0))
