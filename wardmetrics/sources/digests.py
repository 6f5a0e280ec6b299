"""Content-based change detection for each year of input data.

A digest consists of the row count and the sum of the row hashes. It is independent of row order and
file layout, accounts for duplicate rows, and is computed in a single scan with minimal shuffle.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, shiftleft, shiftright, xxhash64

from wardmetrics.sources.schemas import SCHEMAS
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage import files
from wardmetrics.storage.outputs import OutputFolder

# Placeholder year for the digest of a table without yearly files, such as the code lists.
ALL_YEARS = 0
EMPTY_DIGEST = "0:0"

# Hashes are summed in three parts of this many bits. Each sum fits a long, avoiding slow decimals.
_PART_BITS = 22

# Table name -> year -> digest.
type Digests = dict[str, dict[int, str]]


def get_digest_years(name: str, years: Collection[int]) -> list[int]:
    """Return a table's digest keys: the sorted ``years``, or ``[ALL_YEARS]`` if it is not yearly."""
    return sorted(years) if "file_year" in SCHEMAS[name].names else [ALL_YEARS]


def yearly_rows(data: HospitalData, name: str, years: Collection[int]) -> DataFrame:
    """Select a table's declared columns for ``years``, adding ``file_year`` if it is missing."""
    df = data.of_files(years).table(name).select(*SCHEMAS[name].names)
    return (
        df if "file_year" in df.columns else df.withColumn("file_year", lit(ALL_YEARS))
    )


def compute_content_digests(
    data: HospitalData, years_by_table: Mapping[str, Collection[int]]
) -> Digests:
    """Compute digests for the requested years of each table in a single job."""
    digests = {
        name: dict.fromkeys(years, EMPTY_DIGEST)
        for name, years in years_by_table.items()
    }
    sums = [
        _sums(yearly_rows(data, name, years), name)
        for name, years in years_by_table.items()
        if years
    ]
    for name, year, count, *parts in (
        reduce(DataFrame.union, sums).collect() if sums else []
    ):
        hash_sum = sum(part << (index * _PART_BITS) for index, part in enumerate(parts))
        digests[name][year] = f"{count}:{hash_sum}"
    return digests


def get_digest_row_count(digest: str) -> int:
    """Return the row count encoded in a digest."""
    return int(digest.partition(":")[0])


def fingerprint_yearly_inputs(
    data: HospitalData,
    output: OutputFolder,
    table_names: Sequence[str],
    years: Collection[int],
) -> dict[int, list[str]]:
    """Return the content digests of the given tables per year, for use by a ``ProgressTracker``.

    Digests are cached in ``output`` with a fingerprint of their source files, so rows are read only
    if those files have changed. A temporary output is never reused, so it needs no digests.
    """
    if output.temporary:
        return {year: [] for year in years}

    def get_cache_path(name: str) -> str:
        return output.path("_progress", "_digests", name)

    fingerprints, cache = {}, {}
    for name in table_names:
        fingerprints[name] = {
            y: data.of_files([y]).fingerprint(name)
            for y in get_digest_years(name, years)
        }
        cache[name] = _parse_digest_cache(
            files.read_text(data.spark, get_cache_path(name))
        )
    stale_years = {
        name: [
            y
            for y, fingerprint in fingerprints[name].items()
            if cache[name].get(y, [0])[0] != fingerprint
        ]
        for name in table_names
    }
    for name, digests in compute_content_digests(data, stale_years).items():
        if digests:
            cache[name] |= {
                year: [fingerprints[name][year], digest]
                for year, digest in digests.items()
            }
            files.write_text(data.spark, get_cache_path(name), json.dumps(cache[name]))
    return {
        y: [cache[name][get_digest_years(name, [y])[0]][1] for name in table_names]
        for y in years
    }


def _parse_digest_cache(text: str | None) -> dict[int, list]:
    """Parse a digest cache file, treating a missing or partially written one as empty."""
    try:
        return {int(year): entry for year, entry in json.loads(text or "{}").items()}
    except json.JSONDecodeError:
        return {}


def _sums(df: DataFrame, name: str) -> DataFrame:
    # xxhash64 skips nulls, so also hash a bitmask of their positions.
    null_flags = [isnull(column).cast("long") for column in df.columns]
    null_mask = reduce(
        lambda acc, flag: shiftleft(acc, 1).bitwiseOR(flag), reversed(null_flags)
    )
    hashed = df.select("file_year", xxhash64(null_mask, *df.columns).alias("hash"))
    low, middle, high = (shiftright("hash", index * _PART_BITS) for index in range(3))
    parts = [part.bitwiseAND(2**_PART_BITS - 1) for part in (low, middle)] + [high]
    return hashed.groupBy(lit(name), "file_year").agg(F.count("*"), *map(F.sum, parts))
