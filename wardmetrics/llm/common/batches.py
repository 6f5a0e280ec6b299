"""Helpers for running vectorised functions on bounded chunks of text in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from wardmetrics.operators.tasks import ship_library

# Sized so that a chunk's intermediate arrays roughly fit in the CPU caches.
CHUNK_BYTES = 2**20

type Columns = Mapping[str, pa.Array | np.ndarray | list]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, casting the named columns it yields to ``schema``."""
    ship_library(df.sparkSession.sparkContext)
    spark_schema = DataType.fromDDL(schema)
    pa_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [_cast(columns[f.name], f.type) for f in pa_schema], pa_schema
            )
        # An idle worker should not hold on to memory that the next stage's workers need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows, each holding about ``chunk_bytes`` of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def make_text_udf(
    func: Callable[..., pa.Array | np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks. Its first argument is the text."""
    ship_library(SparkSession.active().sparkContext)
    spark_type = DataType.fromDDL(return_type)
    pa_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        slices = _chunk_slices(columns[0], CHUNK_BYTES)
        results = [
            _cast(func(*(column[chunk] for column in columns)), pa_type)
            for chunk in slices
        ]
        return pa.chunked_array(results, pa_type).combine_chunks()

    return arrow_udf(run, spark_type)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size. A chunk exceeds ``chunk_bytes`` by at most one text."""
    for batch in batches:
        for chunk_slice in _chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    sizes = length_func(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(texts)])]


def _cast(values: pa.Array | np.ndarray | list, pa_type: pa.DataType) -> pa.Array:
    return (
        values.cast(pa_type)
        if isinstance(values, pa.Array)
        else pa.array(values, pa_type)
    )
