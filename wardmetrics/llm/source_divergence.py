"""Audit a corpus's sources for pairwise vocabulary divergence and distinctive terms.

Each frequent term gets a *share* per source and for the language as a whole: its smoothed relative
frequency in integer parts per billion. The divergence of two shares p and q is
``floor((p - q)^2 / (p + q))``, one summand of the triangular discrimination (Topsøe, 2000).
All arithmetic uses integers, so the results are exact.

Terms are shuffled as digests (see ``term_counts``), and their text is joined back only for the
report. Sources are compared in *tiles*: two blocks of sources over one slice of the terms. This
bounds the matrix size per task, regardless of how many sources and terms a language has.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
)

from wardmetrics.llm.term_counts import TERM_KEY, TermCounts
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import lookup_join, salted_join
from wardmetrics.storage.scratch import materialize, release

SHARE_UNITS = 1_000_000_000
# Additive smoothing: the pseudocount added to every term's count.
SMOOTHING = 2


@dataclass(frozen=True)
class AuditConfig:
    """Reporting and partitioning options. Partitioning does not affect the results.

    Attributes:
        least_documents: Minimum document frequency of a term within its language.
        top_terms: Number of terms reported per source.
        block_sources: Approximate number of sources on each side of a tile.
        slice_terms: Approximate number of terms per tile.
    """

    least_documents: int = 10
    top_terms: int = 10
    block_sources: int = 64
    slice_terms: int = 4096
    digest_bits: int = 64


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return two rankings of ``item`` by descending ``value`` per ``lang`` and ``source``.

    Where ``part`` is ``pair``, the items are the language's other sources, and the value is the
    divergence summed over all its frequent terms, or 0 if there are none. Where ``part`` is
    ``term``, the items are the source's most overrepresented terms relative to the language.
    ``rank`` starts at 1, and ties are broken by the item's UTF-8 bytes.

    A null ``text``, ``lang`` or ``source`` is treated as an empty string. Every row counts as a
    document, including duplicates, and sources with no terms are still included.
    """
    group_cols = [coalesce(name, lit("")).alias(name) for name in ("lang", "source")]
    labeled_docs = docs.select(*group_cols, "text")
    groups = _assign_group_ids(labeled_docs.select("lang", "source").distinct())
    texts = lookup_join(labeled_docs, groups, ["lang", "source"], "inner")
    counts = TermCounts.of(texts, config.least_documents, config.digest_bits)

    groups = materialize(_with_totals(groups, counts))
    shares = lookup_join(counts.uses, groups, ["group"], "inner").select(
        "group",
        *TERM_KEY,
        _smoothed_share(col("count"), "total").alias("share"),
        _smoothed_share(col("language_count"), "language_total").alias(
            "language_share"
        ),
    )
    shares = materialize(shares)
    release(counts.uses)

    pairs = _rank_source_pairs(shares, groups, config).withColumn("part", lit("pair"))
    terms = _rank_distinctive_terms(shares, counts.vocabulary, config.top_terms)
    ranked = pairs.unionByName(terms.withColumn("part", lit("term")))
    report = lookup_join(ranked, groups, ["group"], "inner")
    return report.select("lang", "source", "part", "item", "value", "rank")


def _assign_group_ids(sources: DataFrame) -> DataFrame:
    """Assign a ``group`` id per ``lang`` and ``source``, and a ``language`` id per ``lang``."""
    groups = materialize(sources.withColumn("group", monotonically_increasing_id()))
    languages = groups.groupBy("lang").agg(F.min("group").alias("language"))
    return materialize(lookup_join(groups, languages, ["lang"], "inner"))


def _with_totals(groups: DataFrame, counts: TermCounts) -> DataFrame:
    """Add the language's vocabulary size (``terms``) and total counts per group and language."""
    group_totals = counts.uses.groupBy("group").agg(F.sum("count").alias("total"))
    lang_totals = counts.vocabulary.groupBy("language").agg(
        F.count("*").alias("terms"), F.sum("count").alias("language_total")
    )
    return (
        salted_join(groups, lang_totals, ["language"], "left")
        .join(group_totals, "group", "left")
        .fillna(0)
    )


def _smoothed_share(count: Column, total_col: str) -> Column:
    # Use a decimal: a count times a billion overflows 64 bits in a large corpus.
    scaled = (count + SMOOTHING).cast("decimal(19, 0)") * SHARE_UNITS
    smoothed_total = greatest(col(total_col) + SMOOTHING * col("terms"), lit(SMOOTHING))
    return 1 + call_function("div", scaled, smoothed_total)


def _rank_distinctive_terms(
    shares: DataFrame, vocabulary: DataFrame, top_n: int
) -> DataFrame:
    """Return each group's ``top_n`` terms, joining text only to the candidates to break ties."""
    p, q = col("share"), col("language_share")
    divergence = call_function("div", (p - q) * (p - q), p + q).alias("value")
    overrepresented = shares.where(p > q).select("group", *TERM_KEY, divergence)
    top_scores = get_top_rows(
        overrepresented.drop(*TERM_KEY), ["group"], [desc("value")], top_n
    )
    thresholds = materialize(
        top_scores.groupBy("group").agg(F.min("value").alias("bar"))
    )
    candidates = lookup_join(overrepresented, thresholds, ["group"], "inner").where(
        col("value") >= col("bar")
    )
    with_text = salted_join(materialize(candidates), vocabulary, TERM_KEY)
    with_text = with_text.select("group", col("term").alias("item"), "value")
    return get_top_rows(with_text, ["group"], [desc("value"), "item"], top_n, "rank")


def _rank_source_pairs(
    shares: DataFrame, groups: DataFrame, config: AuditConfig
) -> DataFrame:
    """For each group, rank the other sources in its language by descending divergence."""
    grid_sizes = groups.groupBy("language").agg(
        ceil(F.count("*") / config.block_sources).cast("int").alias("blocks"),
        (floor(F.max("terms") / config.slice_terms) + 1).cast("int").alias("slices"),
    )
    layout = lookup_join(groups, grid_sizes, ["language"], "inner")
    layout = layout.withColumn("block", pmod(F.hash("source"), "blocks"))

    # Along with its observed shares, each group sends its tiles a default share for missing terms.
    observed = lookup_join(shares, layout.drop("terms"), ["group"], "inner")
    observed = observed.withColumn("slice", pmod(F.hash(*TERM_KEY), "slices"))
    defaults = layout.withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
    defaults = defaults.withColumn("share", _smoothed_share(lit(0), "total"))
    tiles = (
        observed.unionByName(defaults, allowMissingColumns=True)
        .withColumn("facing", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .select(
            "language",
            "low",
            "high",
            "slice",
            "block",
            "group",
            *TERM_KEY,
            "share",
            "terms",
        )
        .groupBy("language", "low", "high", "slice")
    )
    partial_sums = tiles.applyInArrow(
        _compare_tile, "group long, other long, value long"
    )
    pair_totals = partial_sums.groupBy("group", "other").agg(
        F.sum("value").alias("value")
    )
    source_names = groups.select(
        col("group").alias("other"), col("source").alias("item")
    )
    rank = row_number().over(Window.partitionBy("group").orderBy(desc("value"), "item"))
    named_pairs = lookup_join(pair_totals, source_names, ["other"], "inner")
    return named_pairs.select("group", "item", "value", rank.alias("rank"))


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute one term slice's contribution to the divergence of each pair of groups.

    Each pair has one group from each block and is emitted in both directions. The first slice adds
    a baseline that treats every term as missing from both groups. Each slice then corrects the
    baseline for its own terms, so terms absent from both blocks need no computation.
    """

    def compute_divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    defaults = tile.filter(pc.is_null(tile["digest"])).sort_by("group")
    observed = tile.filter(pc.is_valid(tile["digest"]))
    group, block, default_shares = (
        defaults[name].to_numpy() for name in ("group", "block", "share")
    )
    digest_codes = (
        observed["digest"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    keys = (
        observed["variant"].to_numpy().astype(np.int64) * len(observed) + digest_codes
    )
    unique_keys, term_idx = np.unique(keys, return_inverse=True)
    shares = np.repeat(default_shares[:, None], len(unique_keys), axis=1)
    shares[np.searchsorted(group, observed["group"].to_numpy()), term_idx] = observed[
        "share"
    ].to_numpy()

    tile_info = defaults.slice(0, 1).to_pylist()[0]
    baseline_weight = (tile_info["terms"] if tile_info["slice"] == 0 else 0) - len(
        unique_keys
    )
    pair_mask = np.triu(
        block[:, None] + block == tile_info["low"] + tile_info["high"], 1
    )
    values = baseline_weight * compute_divergence(
        default_shares[:, None], default_shares
    )
    for i, row_mask in enumerate(pair_mask):
        values[i, row_mask] += compute_divergence(shares[i], shares[row_mask]).sum(
            axis=1
        )
    pair_groups = group[np.argwhere(pair_mask)].T
    symmetric_pairs = {"group": pair_groups.ravel(), "other": pair_groups[::-1].ravel()}
    return pa.table(symmetric_pairs | {"value": np.tile(values[pair_mask], 2)})
