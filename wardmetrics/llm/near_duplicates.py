"""Group near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is indexed by every (coordinate, value) posting of its signature, and the postings are
   counted. With postings sorted by ascending frequency, two nodes with enough collisions must share
   a posting in their *prefixes*. Most nodes have no shared prefix posting and are pruned.
3. The rest are assigned to *buckets* (the ``home`` column), keyed by the minimum node in their
   prefix posting lists. A node probes each bucket it shares a prefix posting with. Collisions are
   counted by merging posting lists, and pairs above the threshold are verified on their full sets.
4. Connected components are computed from the verified edges.

Candidate pairs are never materialized as rows. A large bucket is split into *cells* of bounded
size. A task compares one cell (the build side) with a bounded batch of probes, skips pairs it has
already connected, and returns a spanning forest. The first pass probes only one cell per bucket,
which is enough to connect a large cluster of near duplicates. A second pass probes the other cells,
and only from other components, so no edge is lost.

Texts generated from one template collide often without being similar. The number of a text's
shingles that occur anywhere else is an upper bound on its overlap with any single text. This exact
bound lets a probe skip the comparisons in a cell, and prunes such texts from the second pass.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardmetrics.llm.common.batches import (
    Columns,
    iter_chunks,
    map_chunks,
    map_partitions,
)
from wardmetrics.llm.common.counts import find_rows_with_duplicate_key
from wardmetrics.llm.common.documents import (
    KEY,
    KEY_SCHEMA,
    join_decisions,
    key_columns,
)
from wardmetrics.llm.common.hashing import mix64
from wardmetrics.llm.minhash import PostingIndex, Similarity
from wardmetrics.operators.components import connected_components
from wardmetrics.operators.skew import lookup_join, salted_join
from wardmetrics.storage.scratch import (
    materialize,
    materialize_compact,
    materialize_with_count,
    release,
)

# Approximate number of shingles per cell, and per batch of probes.
CELL_SHINGLES = 2**17
# Up to this many build-side rows, comparing directly is cheaper than checking the overlap bound.
_HOST_COUNT_THRESHOLD = 4

_DIGEST_COLUMNS = ["digest", "check"]
_PROBE_COLUMNS = ["node", "group", "size"]
_TILE_KEY = ["home", "cell", "batch"]
_POSTING_SCHEMA = "shingle long, holder long, group long"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the minimum id in the connected component, and rows with that id are kept.
    Null texts and texts without words match nothing. Rows with a null id are matched as usual;
    if all ids in a group are null, its ``component_id`` is null and its rows are kept.
    """
    rows = _assign_groups(docs, similarity, cell_shingles)
    kept = col("doc_id").eqNullSafe(col("first.doc_id")).alias("kept")
    return rows.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Deduplicate to a single row per group, with the minimum id, even if that row is repeated.

    All columns are preserved. Rows without words belong to no group and are always kept.
    """
    rows = _assign_groups(docs, similarity, cell_shingles).where(col("n_shingles") > 0)
    is_first = (col("id") == col("first.id")) & (col("version") == col("first.version"))
    keys = rows.groupBy(*KEY).agg(
        F.max(is_first).alias("leads"), F.count("*").alias("rows")
    )
    decisions = materialize(keys.where(~col("leads") | (col("rows") > 1)).drop("rows"))

    unique_docs = join_decisions(docs, decisions, "left_anti").select("row.*")
    duplicate_keys = decisions.where("leads")
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = join_decisions(docs, duplicate_keys, "left_semi").dropDuplicates(KEY)
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_groups(
    docs: DataFrame, similarity: Similarity, cell_shingles: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``KEY`` and ``n_shingles``, and its group's ``first`` row."""
    texts = docs.select("doc_id", *key_columns(), "text")
    schema = f"doc_id long, {KEY_SCHEMA}, n_shingles long, digest long, check long"
    signatures = map_chunks(
        texts,
        partial(_compute_signatures, similarity),
        f"{schema}, signature array<long>",
    )
    signatures = materialize(
        signatures.withColumn("node", monotonically_increasing_id())
    )

    row_key = struct(*KEY, "doc_id")
    distinct_sets = signatures.where(col("n_shingles") > 0).groupBy(*_DIGEST_COLUMNS)
    nodes, n_nodes = materialize_with_count(
        distinct_sets.agg(
            F.min("node").alias("node"),
            F.min(row_key).alias("first"),
            (first("n_shingles") + similarity.coordinates).alias("size"),
            first("signature").alias("signature"),
        )
    )
    members, n_members = materialize_with_count(
        _build_prefixes(nodes, n_nodes, similarity).join(
            nodes.select("node", "size", "first.*"), "node"
        )
    )
    contents = join_decisions(
        docs.select("doc_id", "text"), members.select(*KEY, "node"), "inner"
    )
    contents, n_texts = materialize_with_count(contents.select("node", "row.text"))
    if n_texts > n_members:
        # Deduplicate so that a document with repeated rows contributes its text only once.
        contents = materialize(contents.distinct())
    join = _PostingListJoin(contents, similarity, cell_shingles)

    component = coalesce("component", "node").alias("component")
    labelled = lookup_join(nodes, join.components(members), ["node"], "left")
    labelled = materialize(labelled.select(*_DIGEST_COLUMNS, "first", component))
    first_by_component = labelled.groupBy("component").agg(
        F.min("first").alias("first")
    )
    first_by_digest = salted_join(
        labelled.drop("first"), first_by_component, ["component"]
    )
    rows = salted_join(
        signatures.drop("signature"), first_by_digest, _DIGEST_COLUMNS, "left"
    )
    return rows.select(
        "doc_id", *KEY, "n_shingles", coalesce("first", row_key).alias("first")
    )


def _compute_signatures(similarity: Similarity, chunk: pa.RecordBatch) -> Columns:
    """Compute each text's signature and two hashes that together identify its shingle set."""
    sets = similarity.shingles(chunk["text"])
    signatures = similarity.signatures(sets)
    return {
        **{name: chunk[name] for name in ("doc_id", *KEY)},
        "n_shingles": sets.lengths,
        "digest": sets.sums().view(np.int64),
        "check": sets.with_values(mix64(sets.values)).sums().view(np.int64),
        "signature": pa.FixedSizeListArray.from_arrays(
            signatures.ravel(), similarity.coordinates
        ),
    }


def _build_prefixes(
    nodes: DataFrame, n_nodes: int, similarity: Similarity
) -> DataFrame:
    """Return candidate nodes with their shared ``prefix`` postings and their ``home`` bucket.

    Postings unique to a node sort first, so only the remainder of the prefix is returned.
    """
    postings = nodes.select("node", explode("signature").alias("posting"))
    n_postings = n_nodes * similarity.coordinates
    shared = find_rows_with_duplicate_key(
        postings, n_postings, "posting", F.min("node").alias("opener")
    )
    sorted_postings = sort_array(collect_list(struct("frequency", "posting", "opener")))
    prefix_length = F.size("lists") - similarity.least_collisions + 1
    return (
        shared.groupBy("node")
        .agg(sorted_postings.alias("lists"))
        .where(prefix_length > 0)
        .select(
            "node",
            F.slice("lists.posting", 1, prefix_length).alias("prefix"),
            array_min(F.slice("lists.opener", 1, prefix_length)).alias("home"),
        )
    )


class _PostingListJoin:
    """Similarity join on shared prefix postings. ``contents`` maps ``node`` to ``text``."""

    def __init__(self, contents: DataFrame, similarity: Similarity, cell_shingles: int):
        self._contents = contents
        self._similarity = similarity
        self._cell_shingles = cell_shingles

    def components(self, members: DataFrame) -> DataFrame:
        """Find each matched ``node``'s ``component``, given ``size``, ``prefix`` and ``home``."""
        initial_columns = {"group": col("node"), "anchor": lit(True)}
        members = members.select("node", "size", "prefix", "home").withColumns(
            initial_columns
        )
        members = materialize_compact(members)
        probes = self._visits(members)
        edges = self._links(members, probes, first_cell_only=True)
        labels = materialize_compact(connected_components(edges, "group", "other"))

        pending = probes.where(col("cells") > 1)
        if pending.isEmpty():
            return labels
        members = self._regrouped(
            lookup_join(members, pending, ["node"], "left_semi"), labels
        )
        members = self._sifted(members)
        edges = self._links(members, self._visits(members), first_cell_only=False)
        merges = materialize_compact(connected_components(edges, "group", "other"))
        updated = lookup_join(
            labels, merges.toDF("component", "merged"), ["component"], "left"
        )
        updated = updated.select(
            "node", coalesce("merged", "component").alias("component")
        )
        return updated.union(merges).distinct()

    def _regrouped(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Set ``group`` to the component, and give each large group its own negative ``home``."""
        group = coalesce("component", "node")
        members = lookup_join(members, labels, ["node"], "left").withColumn(
            "group", group
        )
        large_groups = (
            members.groupBy("group").agg(self._parts("cells")).where(col("cells") > 1)
        )
        bucket = when(col("cells").isNull(), col("home")).otherwise(-1 - col("group"))
        updated = lookup_join(members, large_groups, ["group"], "left").withColumn(
            "home", bucket
        )
        return materialize(updated.drop("cells", "component"))

    def _sifted(self, members: DataFrame) -> DataFrame:
        """Prune members that share too few shingles with other groups to match any of them.

        The smaller set in a matching pair must share enough to match a set of its own size, which
        makes it an ``anchor``. Anchors get separate buckets. Large groups need no count, as they
        never probe themselves, and neither do the remaining members if they fit in one cell.
        """
        is_small = col("home") >= 0
        if (members.where(is_small).agg(self._parts("cells")).first().cells or 0) <= 1:
            return members
        texts = members.withColumn(
            "holder", when(is_small, col("node")).otherwise(col("home"))
        )
        texts = texts.join(self._contents, "node").select("holder", "group", "text")
        postings, n_postings = materialize_with_count(
            map_chunks(
                texts,
                partial(_collect_distinct_shingles, self._similarity),
                _POSTING_SCHEMA,
            )
        )
        spans_groups = (F.min("group") != F.max("group")).alias("is_foreign")
        shared = find_rows_with_duplicate_key(
            postings, n_postings, "shingle", spans_groups
        ).where("is_foreign")
        counts = shared.groupBy(col("holder").alias("node")).count()

        size = col("size") - self._similarity.coordinates
        is_similar = self._similarity.is_enough
        overlap = when(is_small, zeroifnull("count")).otherwise(size)
        is_anchor = is_similar(overlap, size, size)
        candidates = members.join(counts, "node", "left").where(
            is_similar(overlap, size, overlap)
        )
        bucket_columns = {
            "anchor": is_anchor,
            "home": 2 * col("home") + is_anchor.cast("int"),
        }
        filtered = materialize(candidates.withColumns(bucket_columns).drop("count"))
        release(postings)
        return filtered

    def _visits(self, members: DataFrame) -> DataFrame:
        """Pair each ``node`` with every ``home`` bucket it must probe and that bucket's ``cells``.

        The smaller of two buckets probes the larger. A bucket probes itself unless it is a single
        group. In both cases, at least one side must be an anchor bucket.
        """
        buckets = members.groupBy("home").agg(self._parts("cells"))
        own_bucket = struct("cells", "home", "anchor").alias("own")
        postings = lookup_join(members, buckets, ["home"], "inner")
        postings = postings.select(
            *_PROBE_COLUMNS, own_bucket, explode("prefix").alias("posting")
        )
        targets = postings.select("posting", col("own").alias("host")).distinct()
        is_self_probe = (col("own") == col("host")) & (col("own.home") >= 0)
        probes = salted_join(postings, targets, ["posting"])
        probes = probes.where((col("own") < col("host")) | is_self_probe)
        probes = probes.where(col("own.anchor") | col("host.anchor"))
        return materialize_compact(
            probes.select(*_PROBE_COLUMNS, "host.cells", "host.home").distinct()
        )

    def _links(
        self, members: DataFrame, probes: DataFrame, first_cell_only: bool
    ) -> DataFrame:
        """Partition into (bucket, cell, probe batch) tiles and find the edges within each tile."""
        batch_counts = probes.groupBy("home", "cells").agg(self._parts("batches"))
        n_active_cells = lit(1) if first_cell_only else col("cells")
        build_side = (
            lookup_join(members, batch_counts, ["home"], "inner")
            .withColumn("cell", pmod(xxhash64("node"), "cells"))
            .where(col("cell") < n_active_cells)
            .withColumn("batch", _explode_range(col("batches")))
            .select(*_TILE_KEY, "node", "group", lit(False).alias("visiting"))
        )
        probe_side = (
            lookup_join(probes.drop("cells"), batch_counts, ["home"], "inner")
            .withColumn("batch", pmod(xxhash64("node"), "batches"))
            .withColumn("cell", _explode_range(n_active_cells))
            .select(*_TILE_KEY, "node", "group", lit(True).alias("visiting"))
        )
        tiles = (
            build_side.union(probe_side)
            .join(self._contents, "node")
            .repartition(*_TILE_KEY)
        )
        tiles = tiles.sortWithinPartitions(*_TILE_KEY, "visiting", "node")
        link_tiles = partial(_link_tiles, self._similarity)
        return map_partitions(tiles, link_tiles, "group long, other long")

    def _parts(self, name: str) -> Column:
        return ceil(F.sum("size") / self._cell_shingles).alias(name)


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _collect_distinct_shingles(
    similarity: Similarity, chunk: pa.RecordBatch
) -> Columns:
    """Return the distinct shingles per ``holder``, which may span many texts."""
    sets = similarity.shingles(chunk["text"])
    holder_hashes = mix64(chunk["holder"].to_numpy())[sets.owners]
    unique_idx = np.sort(np.unique(sets.values ^ holder_hashes, return_index=True)[1])
    columns = {
        name: chunk[name].take(sets.owners[unique_idx]) for name in ("holder", "group")
    }
    return columns | {"shingle": sets.values[unique_idx].view(np.int64)}


def _link_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the edges of each tile. Rows must be sorted by tile, with the build side first."""
    tile, current_key = _Tile(similarity), None
    for chunk in iter_chunks(batches):
        sets = similarity.shingles(chunk["text"])
        signatures = similarity.signatures(sets)
        columns = [
            chunk[name].to_pylist() for name in ("group", "visiting", *_TILE_KEY)
        ]
        edges = []
        for row, (group, is_probe, *tile_key) in enumerate(zip(*columns, strict=True)):
            if tile_key != current_key:
                edges += tile.links()
                tile, current_key = _Tile(similarity), tile_key
            (tile.visit if is_probe else tile.host)(group, sets[row], signatures[row])
        yield _links_to_columns(edges)
    yield _links_to_columns(tile.links())


def _links_to_columns(edges: list[tuple[int, int]]) -> Columns:
    return {
        "group": [group for group, _ in edges],
        "other": [other for _, other in edges],
    }


class _Tile:
    """The build-side rows of one cell, and the groups that probes have connected so far.

    Connected groups share a label, which is the index of one of their build-side rows.
    """

    def __init__(self, similarity: Similarity):
        self._similarity = similarity
        self._sets = []
        self._signatures = []
        self._groups = []
        self._labels = []
        self._host_of: dict[int, int] = {}
        self._index = None

    def host(self, group: int, shingles: np.ndarray, signature: np.ndarray) -> None:
        self._labels.append(self._host_of.setdefault(group, len(self._sets)))
        self._groups.append(group)
        self._sets.append(shingles)
        self._signatures.append(signature)

    def visit(self, group: int, shingles: np.ndarray, signature: np.ndarray) -> None:
        if not self._sets:
            return
        if self._index is None:
            self._index = PostingIndex(np.array(self._signatures), self._similarity)
            self._labels = np.array(self._labels)
        labels = self._labels
        if len(labels) > _HOST_COUNT_THRESHOLD and not self._is_within_reach(
            group, shingles
        ):
            return
        candidates = self._index.matches(signature)
        while True:
            if group in self._host_of:
                candidates = candidates[
                    labels[candidates] != labels[self._host_of[group]]
                ]
            verified = (
                (position, build_idx)
                for position, build_idx in enumerate(candidates.tolist())
                if self._similarity.confirms(shingles, self._sets[build_idx])
            )
            position, build_idx = next(verified, (None, None))
            if build_idx is None:
                return
            labels[labels == labels[build_idx]] = labels[
                self._host_of.setdefault(group, build_idx)
            ]
            candidates = candidates[position + 1 :]

    def _is_within_reach(self, group: int, shingles: np.ndarray) -> bool:
        """Check whether any build row could match, given this set's overlap with other groups."""
        indexed, sole_group, sizes = self._holdings
        idx = indexed.searchsorted(shingles).clip(max=len(indexed) - 1)
        max_overlap = np.count_nonzero(
            (indexed[idx] == shingles) & (sole_group[idx] != group)
        )
        return self._similarity.is_enough(
            sizes.clip(max=max_overlap), len(shingles), sizes
        ).any()

    @cached_property
    def _holdings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted build-side shingles, each one's group (-1 if in several rows), and set sizes."""
        sizes = np.array(list(map(len, self._sets)))
        all_shingles = np.concatenate(self._sets)
        indexed, first_idx, counts = np.unique(
            all_shingles, return_index=True, return_counts=True
        )
        return (
            indexed,
            np.where(counts == 1, np.repeat(self._groups, sizes)[first_idx], -1),
            sizes,
        )

    def links(self) -> list[tuple[int, int]]:
        """Return an edge from each connected group to the minimum group in its component."""
        min_group_by_label = {}
        edges = [
            (group, min_group_by_label.setdefault(self._labels[build_idx], group))
            for group, build_idx in sorted(self._host_of.items())
        ]
        return [(group, other) for group, other in edges if group != other]
