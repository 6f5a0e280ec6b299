"""Per-key row history for each micro-batch, backed by bounded streaming state.

A key's distinct rows are kept in state up to a limit. Beyond that, they are replaced by a single
overflow marker, so a key's history is returned either in full or not at all.
"""

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, isnull, lit, struct, to_json, when

from wardmetrics.streaming.packed_state import with_bucketed_state

# Maximum number of distinct rows kept in state for each key.
MAX_ENTRIES_PER_KEY = 256

_KIND = "_kind"


class Recalled(NamedTuple):
    """A micro-batch from ``with_key_history``, split by row kind.

    Attributes:
        new: Rows that arrived in this batch.
        earlier: Rows from previous batches for the same keys, each included at least once.
        forgotten: Keys that exceeded the state limit and therefore have no ``earlier`` rows.
    """

    new: DataFrame
    earlier: DataFrame
    forgotten: DataFrame

    @classmethod
    def of(cls, batch: DataFrame, key: str) -> "Recalled":
        new_rows, history, overflow_markers = (
            batch.where(col(_KIND) == kind) for kind in cls._fields
        )
        return cls(
            new_rows.drop(_KIND), history.drop(_KIND), overflow_markers.select(key)
        )


def with_key_history(stream: DataFrame, key: str) -> DataFrame:
    """Union the stream with its keys' history. Run in update mode and read with ``Recalled.of``."""
    # Rows are stored as JSON, with column indices instead of names to reduce state size.
    column_ids = {name: str(index) for index, name in enumerate(stream.columns)}
    renamed_df = stream.toDF(*column_ids.values())
    payload_df = renamed_df.drop(column_ids[key])
    entry = to_json(struct(*payload_df.columns))
    entries = renamed_df.select(col(column_ids[key]).alias("key"), entry.alias("entry"))
    history = with_bucketed_state(
        entries,
        ["key"],
        _deduplicate_and_cap_entries,
        _filter_state_by_batch_keys,
        entries.schema.toNullable(),
    )

    kind = when(isnull("entry"), "forgotten").otherwise("earlier")
    column_exprs = {
        name: col("row")[column_id] for name, column_id in column_ids.items()
    } | {key: col("key")}
    parsed = history.withColumn("row", from_json("entry", payload_df.schema))
    return stream.withColumn(_KIND, lit("new")).union(
        parsed.select(*column_exprs.values(), kind)
    )


def _deduplicate_and_cap_entries(entries: pa.Table) -> pa.Table:
    """Return each key's distinct entries, or one null marker if it has ever exceeded the limit."""
    entries = entries.group_by(["key", "entry"], use_threads=False).aggregate([])
    keys, counts = pc.value_counts(entries["key"]).flatten()
    marked_keys = entries["key"].filter(entries["entry"].is_null()).combine_chunks()
    overflow_keys = pa.concat_arrays(
        [keys.filter(pc.greater(counts, MAX_ENTRIES_PER_KEY)), marked_keys]
    ).unique()
    overflow_markers = pa.table(
        [overflow_keys, pa.nulls(len(overflow_keys))], schema=entries.schema
    )
    return pa.concat_tables(
        [
            entries.filter(pc.invert(pc.is_in(entries["key"], overflow_keys))),
            overflow_markers,
        ]
    )


def _filter_state_by_batch_keys(held: pa.Table, arrived: pa.Table) -> pa.Table:
    return held.filter(pc.is_in(held["key"], arrived["key"].combine_chunks()))
