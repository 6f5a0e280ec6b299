"""String cleaning and code matching. Null codes never match, so predicates are safe to negate."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

from wardmetrics.functions.logic import any_of


def starts_with_any(code: Column, prefixes: Iterable[str]) -> Column:
    """Return whether the code starts with any prefix, using one lookup per prefix length."""
    prefixes_by_length: dict[int, list[str]] = {}
    for prefix in prefixes:
        prefixes_by_length.setdefault(len(prefix), []).append(prefix)
    return any_of(
        F.substring(code, 1, length).isin(group)
        for length, group in prefixes_by_length.items()
    )


def contains_any(code: Column, substrings: Iterable[str]) -> Column:
    return any_of(code.contains(substring) for substring in substrings)


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces, returning null if the result is empty."""
    text = trim(text)
    return when(text != "", text)
