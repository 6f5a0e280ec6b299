"""Hash-bucketed streaming state for high-cardinality keys with few rows each.

The time and memory overhead of a Spark state entry far exceeds the cost of the two or three rows
that most keys have. Keys are therefore hashed into *buckets*, and each bucket's rows are stored as
one compressed value. A micro-batch reads and rewrites only the buckets that contain its keys.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from wardmetrics.operators.tasks import ship_library

# Changing the number of buckets invalidates existing checkpoints.
NUM_STATE_BUCKETS = 1024
# Number of rows to buffer between reduce calls.
_BUFFER_ROWS = 200_000
_BUCKET = "_pack"

type Reduction = Callable[[pa.Table], pa.Table]


def with_bucketed_state(
    df: DataFrame,
    key_cols: Sequence[str],
    reduce_fn: Reduction,
    output_fn: Callable[[pa.Table, pa.Table], pa.Table],
    output_schema: StructType,
) -> DataFrame:
    """Emit ``output_fn(state_rows, new_rows)`` per bucket and micro-batch. Requires update mode.

    ``reduce_fn`` selects the rows to keep in state and must give the same result when applied
    incrementally. It also runs as a map-side combine before the shuffle, so even a hot key with a
    third of all rows causes no task skew. A static DataFrame is treated as a single initial batch.
    """
    arrow_schema = to_arrow_schema(df.schema.toNullable())

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _buffer_tables(pa.table(batch) for batch in batches):
            yield from reduce_fn(chunk).to_batches()

    def reduce_frames(frames: Iterable[pd.DataFrame]) -> pa.Table:
        reduced = arrow_schema.empty_table()
        tables = (
            pa.Table.from_pandas(frame, arrow_schema, False, nthreads=1)
            for frame in frames
        )
        for chunk in _buffer_tables(tables):
            reduced = reduce_fn(pa.concat_tables([reduced, chunk]))
        return reduced

    def process_static_bucket(frame: pd.DataFrame) -> pd.DataFrame:
        return output_fn(arrow_schema.empty_table(), reduce_frames([frame])).to_pandas()

    def update_bucket_state(
        _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        new_rows = reduce_frames(frames)
        state_rows = (
            _deserialize_table(*state.get)
            if state.exists
            else arrow_schema.empty_table()
        )
        state.update(
            (
                _serialize_table(
                    reduce_fn(pa.concat_tables([state_rows, new_rows]))
                    if state_rows
                    else new_rows
                ),
            )
        )
        yield output_fn(state_rows, new_rows).to_pandas()

    ship_library(df.sparkSession.sparkContext)
    combined = df.mapInArrow(combine_partition, df.schema.toNullable())
    buckets = combined.withColumn(
        _BUCKET, pmod(xxhash64(*key_cols), lit(NUM_STATE_BUCKETS))
    ).groupBy(_BUCKET)
    if not df.isStreaming:
        return buckets.applyInPandas(process_static_bucket, output_schema)
    return buckets.applyInPandasWithState(
        update_bucket_state,
        output_schema,
        "held binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer = []
    for table in filter(len, tables):
        buffer.append(table)
        if sum(map(len, buffer)) >= _BUFFER_ROWS:
            yield pa.concat_tables(buffer)
            buffer = []
    if buffer:
        yield pa.concat_tables(buffer)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(value: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.py_buffer(value)).read_all()
