"""Predecessor tracking for streams with out-of-order rows.

Streams do not support ``lag``, and storing the full history would make state unbounded for a hot
key. State therefore keeps only the first and last row per key and day, so it is bounded by the
number of dates. A *span* runs from the last row of one day to the first row of the key's next day
with data.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, struct, unix_date

from wardmetrics.streaming.packed_state import with_bucketed_state

_IS_NEW = "_is_new"


def track_span_endpoints(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Emit the spans that have a new endpoint in each micro-batch.

    Run in update mode and read with ``get_new_first_rows_per_day``. ``order_cols`` must start with
    a non-null date column and uniquely identify the rows within a key.
    """
    # Store dates as epoch days because some years are outside Python's date range.
    date_cols = {name for name, dtype in df.dtypes if dtype == "date"}
    encoded_df = df.select(
        *key_cols,
        *[
            unix_date(name).alias(name) if name in date_cols else name
            for name in order_cols
        ],
    )
    previous_cols = [f"_previous_{name}" for name in order_cols]
    span_schema = encoded_df.withColumns(
        dict(zip(previous_cols, map(col, order_cols)))
    ).schema.toNullable()

    def get_daily_endpoints(table: pa.Table) -> pa.Table:
        sort_keys = [(name, "ascending") for name in (*key_cols, *order_cols)]
        table = table.combine_chunks().sort_by(sort_keys, null_placement="at_start")
        is_first_of_day = _is_group_start(table, [*key_cols, order_cols[0]])
        return table.filter(is_first_of_day | np.roll(is_first_of_day, -1))

    def get_new_spans(state_rows: pa.Table, new_rows: pa.Table) -> pa.Table:
        is_new = pa.array(np.repeat([False, True], [len(state_rows), len(new_rows)]))
        endpoints = pa.concat_tables([state_rows, new_rows]).append_column(
            _IS_NEW, is_new
        )
        endpoints = get_daily_endpoints(endpoints) if state_rows else endpoints
        is_new = endpoints[_IS_NEW].to_numpy()
        is_span_end = _is_group_start(endpoints, order_cols[:1]) & ~_is_group_start(
            endpoints, key_cols
        )
        end_indices = np.flatnonzero(is_span_end & (is_new | np.roll(is_new, 1)))
        end_rows = endpoints.drop_columns(_IS_NEW).take(end_indices)
        start_rows = endpoints.select(order_cols).take(end_indices - 1)
        return pa.table([*end_rows.columns, *start_rows.columns], span_schema.names)

    def build_endpoint_struct(columns: Sequence[str]) -> Column:
        decoders = [
            date_from_unix_date if name in date_cols else col for name in order_cols
        ]
        return struct(
            *[
                decode(column).alias(name)
                for decode, column, name in zip(decoders, columns, order_cols)
            ]
        )

    spans = with_bucketed_state(
        encoded_df, key_cols, get_daily_endpoints, get_new_spans, span_schema
    )
    return spans.select(
        *key_cols,
        build_endpoint_struct(previous_cols).alias("start"),
        build_endpoint_struct(order_cols).alias("end"),
    )


def get_new_first_rows_per_day(spans: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each day's first ``row`` and the ``previous`` row from a ``track_span_endpoints`` batch.

    Both are structs of the ordering columns. A key and day appear once if either row arrived in
    this batch, superseding their output from earlier batches. A key's first day is never included.
    """
    return spans.select(
        *key_cols, col("end").alias("row"), col("start").alias("previous")
    )


def _is_group_start(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any of ``columns`` (null-safe)."""
    differs = np.zeros(len(table), bool)
    for name in columns:
        codes = pc.dictionary_encode(
            table[name].combine_chunks(), "encode"
        ).indices.to_numpy()
        differs |= np.diff(codes, prepend=-1) != 0
    return differs
