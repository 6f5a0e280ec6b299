"""Compress vectors to one byte per subvector with product quantisation (Jégou et al., 2011).

Components are scaled to integers, so distances and sums are exact and results do not depend on
partitioning. Each subspace has its own codebook, fitted on all rows with Lloyd's algorithm.

Each subvector's assigned centroid and exact distance are stored between passes, and only *active*
centroids, those that moved in the last update, are searched again (Kaukoranta et al., 2000). If a
subvector's centroid is unchanged, it is still the nearest of the unchanged centroids, so only the
active ones need checking. If its centroid moved, all centroids are searched. In both cases ties are
broken by the lower index, as in a full search.

Vectors are never shuffled: each task computes partial sums, so only codebook-sized data is
transferred.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    conv,
    flatten,
    lit,
    sequence,
    size,
    struct,
    substring,
    transform,
)

from wardmetrics.llm.common.batches import Columns, map_partitions
from wardmetrics.llm.common.ragged import Ragged
from wardmetrics.storage.scratch import materialize, release

# Approximate number of subvector-centroid distances computed per batch.
_PAIRS_AT_ONCE = 2**22


@dataclass(frozen=True)
class QuantisationConfig:
    """Product quantisation settings.

    Vectors are split into ``parts`` subvectors, each with a codebook of ``entries`` centroids. A
    component x is converted to floor(``scale`` * x).
    """

    parts: int = 16
    entries: int = 64
    scale: int = 256
    iterations: int = 2

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError("There must be a part, with from 1 to 256 entries")


class Assignment(NamedTuple):
    """Nearest centroid index and squared distance for each vector and subspace."""

    codes: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` and indexed by subspace, centroid and component."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """SHA-256 digest of all components, serialised as comma-separated decimal integers."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def encode(self, df: DataFrame, vector: str = "embedding") -> DataFrame:
        """Encode new rows as ``fit_codes`` does, truncating vectors to the codebooks' dimension."""
        return _select_encoded_output(
            _run_assignment_pass(_select_valid_rows(df, vector), self, last=True),
            df,
            vector,
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its ``code``, using the midpoint of each quantisation step."""
        num_subspaces, num_centroids, width = self.entries.shape
        components = lit((self.entries.ravel() + 0.5) / self.scale)

        def lookup_centroid(subspace: Column) -> Column:
            index = conv(F.hex(substring(code, subspace + 1, 1)), 16, 10).cast("int")
            return F.slice(
                components, (subspace * num_centroids + index) * width + 1, width
            )

        return flatten(
            transform(sequence(lit(0), lit(num_subspaces - 1)), lookup_centroid)
        )

    def assign(self, vectors: np.ndarray) -> Assignment:
        """Run a full centroid search for integer vectors indexed by row, subspace and component."""
        nearest = [
            _nearest(vectors[:, subspace], codebook)
            for subspace, codebook in enumerate(self.entries)
        ]
        return Assignment(*map(np.column_stack, zip(*nearest, strict=True)))

    def reassign(
        self, vectors: np.ndarray, before: Assignment, moved: np.ndarray
    ) -> Assignment:
        """Incrementally update ``before`` for the ``moved`` centroids. Equivalent to ``assign``."""
        updated = Assignment(before.codes.astype(np.intp), before.distances.copy())
        for subspace in np.flatnonzero(moved.any(axis=1)):
            codebook = self.entries[subspace]
            active = np.flatnonzero(moved[subspace])
            codes = updated.codes[:, subspace]
            distances = updated.distances[:, subspace]
            unchanged = ~moved[subspace, codes]

            candidates, candidate_dists = _nearest(
                vectors[unchanged, subspace], codebook[active]
            )
            prev_codes = codes[unchanged]
            prev_dists = distances[unchanged]
            is_better = (candidate_dists < prev_dists) | (
                (candidate_dists == prev_dists) & (active[candidates] < prev_codes)
            )
            codes[unchanged] = np.where(is_better, active[candidates], prev_codes)
            distances[unchanged] = np.minimum(candidate_dists, prev_dists)
            codes[~unchanged], distances[~unchanged] = _nearest(
                vectors[~unchanged, subspace], codebook
            )
        return updated


def fit_codes(
    df: DataFrame,
    quantisation: QuantisationConfig = QuantisationConfig(),
    id_col: str = "vec_id",
    vector: str = "embedding",
) -> tuple[Codebooks, DataFrame]:
    """Fit codebooks and encode each row as a binary ``code`` with its squared ``error``.

    These columns replace the vector column and any existing columns with the same names. Centroids
    are initialised from the rows with the lowest ``id_col``, with nulls last and ties broken by the
    vector. Too few rows yield fewer centroids, and empty input yields no centroids or output rows.
    Each centroid is updated to the floored mean of its subvectors, or left unchanged if it has none.

    Rows are dropped if the vector is null or has a null or non-finite component. Rows are not
    deduplicated. Vectors are zero-padded to the maximum length, rounded up to a multiple of the
    number of subspaces. Components are clipped only to keep the error from overflowing 64 bits; the
    limit is above 700,000 for 64 dimensions.
    """
    state = _select_valid_rows(df, vector, id_col)
    codebooks = _init_codebooks(state, quantisation)
    moved = None
    for _ in range(quantisation.iterations):
        prev_state = state
        state = materialize(_run_assignment_pass(state, codebooks, moved))
        release(prev_state)
        centroids = _means(state, codebooks.entries)
        codebooks, moved = replace(codebooks, entries=centroids), (
            centroids != codebooks.entries
        ).any(axis=2)
        if not moved.any():
            break
    encoded_df = materialize(_run_assignment_pass(state, codebooks, moved, last=True))
    release(state)
    return codebooks, _select_encoded_output(encoded_df, df, vector)


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (lowest on ties) and squared distance."""
    partial_dists = points @ (-2 * entries.T)
    partial_dists += np.einsum("ew,ew->e", entries, entries)
    nearest = partial_dists.argmin(axis=1)
    return nearest, partial_dists[np.arange(len(points)), nearest] + np.einsum(
        "nw,nw->n", points, points
    )


def _scale_to_integers(
    vectors: pa.Array, parts: int, width: int, scale: int
) -> np.ndarray:
    ragged = Ragged.from_arrow(vectors)
    dim = parts * width
    padded = np.zeros((len(ragged), ragged.lengths.max(initial=dim)))
    padded[np.arange(padded.shape[1]) < ragged.lengths[:, None]] = ragged.values
    limit = math.isqrt(np.iinfo(np.int64).max // dim) // 2 - 1
    scaled = np.floor(np.clip(padded[:, :dim], -limit / scale, limit / scale) * scale)
    return scaled.astype(np.int64).reshape(-1, parts, width)


def _passthrough_columns(df: DataFrame, vector: str) -> list[str]:
    return [
        name
        for name in df.columns
        if name.lower() not in (vector.lower(), "code", "error")
    ]


def _select_valid_rows(
    df: DataFrame, vector: str, id_col: str | None = None
) -> DataFrame:
    """Select each finite ``vector`` and its ``id``, packing other columns by position in ``row``."""
    passthrough_cols = [struct("*")[name] for name in _passthrough_columns(df, vector)]
    # Add a placeholder field because Parquet cannot store an empty struct.
    fields = [
        column.alias(f"_{index}")
        for index, column in enumerate([*passthrough_cols, lit(0)])
    ]
    valid_df = df.select(
        struct(*fields).alias("row"),
        (col(id_col) if id_col else lit(0)).alias("id"),
        col(vector).alias("vector"),
    )
    # The predicate is null for null vectors and vectors containing nulls, so those are dropped too.
    for value in (math.nan, math.inf, -math.inf):
        valid_df = valid_df.where(~array_contains("vector", lit(value).cast("float")))
    return valid_df


def _select_encoded_output(
    encoded_df: DataFrame, source_df: DataFrame, vector: str
) -> DataFrame:
    names = _passthrough_columns(source_df, vector)
    passthrough_cols = [
        col("row")[f"_{index}"].alias(name) for index, name in enumerate(names)
    ]
    return encoded_df.select(*passthrough_cols, "code", "error")


def _init_codebooks(sound: DataFrame, quantisation: QuantisationConfig) -> Codebooks:
    (max_dim,) = sound.agg(F.max(size("vector"))).first()
    width = max(math.ceil((max_dim or 0) / quantisation.parts), 1)
    sorted_df = sound.select("id", "vector").orderBy(asc_nulls_last("id"), "vector")
    seeds = pa.array(
        [row.vector for row in sorted_df.take(quantisation.entries)],
        pa.list_(pa.float64()),
    )
    centroids = _scale_to_integers(seeds, quantisation.parts, width, quantisation.scale)
    return Codebooks(centroids.transpose(1, 0, 2).copy(), quantisation.scale)


def _run_assignment_pass(
    state: DataFrame,
    codebooks: Codebooks,
    moved: np.ndarray | None = None,
    last: bool = False,
) -> DataFrame:
    """Assign each subvector to its nearest centroid.

    ``state`` comes from ``_select_valid_rows`` if ``moved`` is None, else from the previous pass.
    """
    num_subspaces, num_centroids, width = codebooks.entries.shape
    batch_size = max(_PAIRS_AT_ONCE // (num_subspaces * max(num_centroids, width)), 1)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in (
            b[start : start + batch_size]
            for b in batches
            for start in range(0, len(b), batch_size)
        ):
            if moved is None:
                vectors = _scale_to_integers(
                    batch["vector"], num_subspaces, width, codebooks.scale
                )
                codes, distances = codebooks.assign(vectors)
            else:
                vectors = _matrix(batch["vector"], num_subspaces, width)
                previous = _unpack_codes(batch["code"], num_subspaces), _matrix(
                    batch["distances"], num_subspaces
                )
                codes, distances = codebooks.reassign(
                    vectors, Assignment(*previous), moved
                )
            packed = codes.astype(np.uint8).ravel().view(f"S{num_subspaces}")
            yield {
                "row": batch["row"],
                "vector": pa.FixedSizeListArray.from_arrays(
                    vectors.ravel(), num_subspaces * width
                ),
                "code": pa.array(packed, pa.binary(num_subspaces)),
                "distances": pa.FixedSizeListArray.from_arrays(
                    distances.ravel(), num_subspaces
                ),
                "error": distances.sum(axis=1),
            }

    extra_fields = "error long" if last else "vector array<int>, distances array<long>"
    row_type = state.schema["row"].dataType.simpleString()
    return map_partitions(
        state.drop("id"),
        assign_partition,
        f"row {row_type}, code binary, {extra_fields}",
    )


def _means(state: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Return the floored mean of each cluster, keeping the current centroid for empty clusters."""
    num_subspaces, num_centroids, width = entries.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((width + 1, num_subspaces * num_centroids), np.int64)
        for batch in batches:
            centroid_ids = (
                _unpack_codes(batch["code"], num_subspaces)
                + num_centroids * np.arange(num_subspaces)
            ).ravel()
            for total, values in zip(
                sums, [*_matrix(batch["vector"], width).T, 1], strict=True
            ):
                np.add.at(total, centroid_ids, values)
        yield {"place": np.flatnonzero(sums), "sum": sums[sums != 0]}

    partial_sums = map_partitions(
        state.select("vector", "code"), sum_partition, "place int, sum long"
    )
    flat_indices, totals = partial_sums.groupBy("place").sum("sum").toArrow().columns
    sums = np.zeros((width + 1, num_subspaces, num_centroids), np.int64)
    sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    means = np.moveaxis(sums[:-1] // np.maximum(sums[-1], 1), 0, -1)
    return np.where(sums[-1, ..., None] > 0, means, entries)


def _matrix(list_array: pa.Array, *shape: int) -> np.ndarray:
    return list_array.flatten().to_numpy().astype(np.int64).reshape(-1, *shape)


def _unpack_codes(codes: pa.Array, parts: int) -> np.ndarray:
    fixed_width = codes.cast(pa.binary(parts))
    code_bytes = np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        len(fixed_width) * parts,
        fixed_width.offset * parts,
    )
    return code_bytes.reshape(-1, parts)
