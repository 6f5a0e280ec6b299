"""Match the codes in a large table against a code list, exactly or by prefix."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    substring,
    trim,
    when,
)

from wardmetrics.functions import charlson

# Size limits for inlining a list into the query plan as literals and for broadcasting it. Longer
# lists use a regular join.
MAX_LITERAL_ENTRIES = 1_000
MAX_BROADCAST_ENTRIES = 100_000

_ENTRY = "_entry"


class CodeList:
    """A list of codes: ``entries`` has the columns ``code`` and ``category``, which may be null.

    Prefix matching uses one equi-join per entry length, so it neither shuffles the large table nor
    compares every code with every entry.
    """

    def __init__(self, entries: DataFrame):
        self.entries = entries.where(col("code").isNotNull())

    def exclude(self, df: DataFrame, code_col: str) -> DataFrame:
        """Drop the rows whose ``code_col`` is in the list. Rows with a null code are kept."""
        if self._at_most(MAX_LITERAL_ENTRIES):
            return df.where(
                col(code_col).isNull() | ~col(code_col).isin(self._first_codes)
            )
        return self.flag(df, code_col, "_listed").where(~col("_listed")).drop("_listed")

    def flag(self, df: DataFrame, code_col: str, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether ``code_col`` is in the list."""
        if self._at_most(MAX_LITERAL_ENTRIES):
            is_listed = col(code_col).isNotNull() & col(code_col).isin(
                self._first_codes
            )
            return df.withColumn(name, is_listed)
        joined = df.join(
            self._masks.select(_ENTRY), col(code_col) == col(_ENTRY), "left"
        )
        return joined.withColumn(name, col(_ENTRY).isNotNull()).drop(_ENTRY)

    def classify(self, df: DataFrame, code: Column, exact: bool = False) -> DataFrame:
        """Add ``mask``, the Charlson category bitmask of the entries that ``code`` starts with.

        With ``exact``, the code must equal an entry. No rows are dropped or duplicated.
        """
        join_keys = [code] if exact else [substring(code, 1, n) for n in self._lengths]
        df = df.withColumn("mask", lit(0))
        for join_key in join_keys:
            df = (
                df.join(self._masks, join_key == col(_ENTRY), "left")
                .withColumn(
                    "mask", col("mask").bitwiseOR(coalesce("_entry_mask", lit(0)))
                )
                .drop(_ENTRY, "_entry_mask")
            )
        return df

    def keep_listed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose trimmed ``code`` has a category, with their ``mask``."""
        return self.classify(df, trim("code")).where(col("mask") != 0)

    def match_prefixes(self, df: DataFrame, code: Column, name: str) -> DataFrame:
        """Join each row to every distinct entry that ``code`` starts with, as column ``name``."""
        prefixes = [
            when(length(code) >= n, substring(code, 1, n)) for n in self._lengths
        ]
        codes = self._masks.select(col(_ENTRY).alias(name))
        candidates = explode(array(*prefixes).cast("array<string>"))
        return df.withColumn(name, candidates).join(codes, name, "left_semi")

    @cached_property
    def _masks(self) -> DataFrame:
        """Lookup table of each distinct entry's category bitmask, broadcast if small enough."""
        can_broadcast = self._at_most(MAX_BROADCAST_ENTRIES)
        entries = self.entries.coalesce(1) if can_broadcast else self.entries
        masks = entries.groupBy(col("code").alias(_ENTRY)).agg(
            bit_or(charlson.category_mask(col("category"))).alias("_entry_mask")
        )
        return broadcast(masks) if can_broadcast else masks

    @cached_property
    def _first_codes(self) -> list[str]:
        """The codes collected to the driver, capped at one more than the broadcast limit."""
        return [
            code
            for (code,) in self.entries.select("code").take(MAX_BROADCAST_ENTRIES + 1)
        ]

    @cached_property
    def _lengths(self) -> list[int]:
        if self._at_most(MAX_BROADCAST_ENTRIES):
            return sorted({len(code) for code in self._first_codes})
        return sorted(
            n for (n,) in self.entries.select(length("code")).distinct().collect()
        )

    def _at_most(self, size: int) -> bool:
        return len(self._first_codes) <= size
