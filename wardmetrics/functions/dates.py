"""Calendar helpers."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofmonth,
    dayofweek,
    explode,
    lit,
    lpad,
    make_date,
    month,
    sequence,
    substring,
    when,
)

# The registry's sentinel for a null date: the person is still alive or still registered.
NULL_DATE_SENTINEL = date(1600, 1, 1)


def year_range(first: int, last: int) -> range:
    """Return the years from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"The last year, {last}, comes before the first, {first}")
    return range(first, last + 1)


def to_year_ranges(years: Iterable[int]) -> list[range]:
    """Merge years into the fewest contiguous ranges."""
    years = set(years)
    start_years = sorted(year for year in years if year - 1 not in years)
    end_years = sorted(year for year in years if year + 1 not in years)
    return list(map(year_range, start_years, end_years))


def first_day_of_year(year: int | Column) -> Column:
    return make_date(lit(year), lit(1), lit(1))


def last_day_of_year(year: int | Column) -> Column:
    return make_date(lit(year), lit(12), lit(31))


def week_start(date_col: Column | str) -> Column:
    """Return the Sunday on or before the given date."""
    return date_sub(date_col, dayofweek(date_col) - 1)


def format_ddmmyyyy(date_col: Column | str) -> Column:
    """Format a date as DDMMYYYY, using arithmetic to avoid per-row date formatter overhead."""
    date_int = (
        dayofmonth(date_col) * 1_000_000 + month(date_col) * 10_000 + F.year(date_col)
    )
    return lpad(date_int.cast("string"), 8, "0")


def extract_year(date_str: Column | str) -> Column:
    """Extract the year from DDMMYYYY (null unless four digits) without validating the rest."""
    year_str = substring(date_str, 5, 4)
    return when(year_str.rlike("[0-9]{4}"), year_str.try_cast("int"))


def nullify_sentinel_date(column: str) -> Column:
    """Replace the registry's sentinel date with null."""
    return when(
        col(column) != lit(NULL_DATE_SENTINEL.isoformat()).cast("date"), col(column)
    )


def explode_date_range(start: Column, end: Column) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive. Requires ``start <= end``."""
    return explode(sequence(start, end))
