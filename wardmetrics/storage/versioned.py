"""A versioned, merge-on-read Parquet table with atomic commits.

Each version is an ordinary Spark write to a new numbered folder, committed once Spark writes its
``_SUCCESS`` marker. The table is partitioned by a function of its key. For each affected partition,
a version holds either a delta of changed rows or, periodically, a full snapshot. An update therefore
reads and writes only the affected partitions, and nothing is rewritten in place.
"""

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, regexp_extract, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import lookup_join, get_shuffle_partitions
from wardmetrics.operators.small_tables import from_rows
from wardmetrics.storage import files
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import materialize

# Once a partition has this many deltas, its next update compacts it to keep reads cheap.
MAX_CHANGE_FOLDERS = 10

_DELETED = "_deleted"
_KEY = "_key"
_PART = "_part"
_VERSION = "_version"
_WHOLE = "_whole"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-(whole|changes)")
_SINGLE_PARTITION = "0"

# Maps each partition id to its latest snapshot folder, if any, and its subsequent delta folders.
type _Chains = dict[int, tuple[list[str], list[str]]]


def hash_partition_expr(spark: SparkSession, column: str) -> str:
    """Build a ``partition`` expression: the hash of ``column`` modulo the shuffle partitions."""
    return f"pmod(xxhash64({column}), {get_shuffle_partitions(spark)})"


class VersionedTable:
    """A versioned table in an output folder. Row-level updates require a unique ``key``.

    ``partition`` is a SQL expression over key columns with at most a few thousand integer values.
    If ``schema`` is omitted, it is taken from the DataFrame written. All three are stored as table
    metadata, so readers can omit them. The partitioning cannot change once stored.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: StructType | None = None,
        key: Sequence[str] = (),
        partition: str = _SINGLE_PARTITION,
    ):
        self.spark = output.spark
        self.path = output.path(name)
        self._declared_schema = schema
        metadata = self._stored_layout()
        self.key = list(key) or metadata.get("key", [])
        self._partition = metadata.get("partition", partition)
        # Committed folders are immutable, so their listings can be cached.
        self._names_in = cache(partial(files.list_names, self.spark))

    @property
    def schema(self) -> StructType:
        if self._declared_schema is None and self.version < 0:
            raise FileNotFoundError(f"{self.path} holds no complete table")
        return self._declared_schema or StructType.fromJson(
            self._stored_layout()["schema"]
        )

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return next((version for version, _ in self._folders()), -1)

    def read(
        self, matching: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before version ``before`` was written.

        ``matching`` holds a subset of the key columns, including those used for partitioning. Only
        rows matching its values are returned, and all other partitions are pruned.
        """
        if matching is None or not any(self._folders(before)):
            return self._rows(self._chains(None, before))
        # Materializing gives the keys a known size, so a small set avoids shuffling the table.
        filter_df = materialize(matching.distinct())
        return self._rows(self._chains(self._parts_of(filter_df), before), filter_df)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``. This is a no-op if ``version`` is already committed."""
        latest_version = self.version
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            schema = self._declared_schema or df.schema
            metadata = dict(
                schema=schema.jsonValue(), key=self.key, partition=self._partition
            )
            if metadata != self._stored_layout():
                files.write_text(
                    self.spark, files.join(self.path, "_layout"), json.dumps(metadata)
                )
            self._write(
                _with_deleted_flag(df, schema).withColumn(_WHOLE, lit(True)),
                version,
                "whole",
            )

    def update(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply ``upserts`` and delete the keys in ``deletes`` in a single atomic commit.

        No key may appear in both. This is a no-op if ``version`` is already committed, which makes
        replaying a micro-batch idempotent.
        """
        if not self.key:
            raise ValueError(
                f"{self.path} has no key, so it can only be replaced whole"
            )
        latest_version = self.version
        version = latest_version + 1 if version is None else version
        if latest_version < 0 or version <= latest_version:
            self.replace(upserts, version)
            return

        changes_df = _with_deleted_flag(upserts, self.schema)
        if deletes is not None:
            tombstones_df = deletes.select(*self.key, lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        chains = self._chains()
        parts_to_compact = {
            part
            for part, (_, deltas) in chains.items()
            if len(deltas) >= MAX_CHANGE_FOLDERS
        }
        if parts_to_compact:
            changes_df = materialize(changes_df)
            parts_to_compact &= self._parts_of(changes_df)
            existing_df = self._rows({part: chains[part] for part in parts_to_compact})
            changes_df = changes_df.union(
                _with_deleted_flag(
                    self._untouched(existing_df, changes_df), self.schema
                )
            )
        is_snapshot = self._part.isin(list(parts_to_compact))
        self._write(changes_df.withColumn(_WHOLE, is_snapshot), version, "changes")

    def arranged(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` so that writing it produces one file per table partition.

        Writes normally rebalance on their own. In stateful streaming micro-batches, however, Spark
        disables AQE and ignores the rebalance hint, so every task would write to every partition.
        """
        return df.repartitionById(get_shuffle_partitions(self.spark), self._part)

    @property
    def _part(self) -> Column:
        return expr(f"coalesce(int({self._partition}), -1)")

    def _parts_of(self, df: DataFrame) -> set[int]:
        return {part for (part,) in df.select(self._part).distinct().collect()}

    def _stored_layout(self) -> dict:
        return json.loads(
            files.read_text(self.spark, files.join(self.path, "_layout")) or "{}"
        )

    def _folders(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Yield committed (version, folder) pairs from the newest to the last full overwrite."""
        for name in reversed(files.list_names(self.spark, self.path)):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            folder = files.join(self.path, name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if files.exists(self.spark, files.join(folder, "_SUCCESS")):
                yield int(match[1]), folder
                if match[2] == "whole":
                    return

    def _chains(
        self, parts: Collection[int] | None = None, before: int | None = None
    ) -> _Chains:
        chains = defaultdict(lambda: ([], []))
        for _, folder in self._folders(before):
            for kind, value in enumerate(["true", "false"]):
                for name in self._names_in(
                    parent := files.join(folder, f"{_WHOLE}={value}")
                ):
                    part = int(name.removeprefix(f"{_PART}="))
                    if (parts is None or part in parts) and not chains[part][0]:
                        chains[part][kind].append(files.join(parent, name))
        return chains

    def _rows(self, chains: _Chains, filter_df: DataFrame | None = None) -> DataFrame:
        """Merge snapshots with deltas, keeping the latest row per key and dropping deleted keys."""
        schema = self.schema
        reader = self.spark.read.schema(
            StructType([*schema, StructField(_DELETED, BooleanType())])
        )
        version = regexp_extract("_metadata.file_path", rf".*/(\d+)-\w+/{_WHOLE}", 1)

        def scan(paths: list[str]) -> DataFrame:
            df = reader.parquet(*paths).withColumn(_VERSION, version)
            if filter_df is None:
                return df
            keys_df = _with_null_safe_key(filter_df, filter_df.columns).select(_KEY)
            return lookup_join(
                _with_null_safe_key(df, filter_df.columns), keys_df, [_KEY], "left_semi"
            )

        def drop_tombstones(df: DataFrame) -> DataFrame:
            return df.where(~col(_DELETED)).select(*schema.names)

        snapshots, deltas = (
            [path for chain in chains.values() for path in chain[k]] for k in (0, 1)
        )
        snapshot_df = (
            drop_tombstones(scan(snapshots))
            if snapshots
            else from_rows(self.spark, [], schema)
        )
        if not deltas:
            return snapshot_df
        changes_df = scan(deltas)
        latest_df = get_top_rows(changes_df, self.key, [desc(_VERSION)])
        return self._untouched(snapshot_df, changes_df).union(
            drop_tombstones(latest_df)
        )

    def _untouched(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return (
            _with_null_safe_key(df, self.key)
            .join(_with_null_safe_key(changes_df, self.key), _KEY, "left_anti")
            .drop(_KEY)
        )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        df = df.withColumn(_PART, self._part)
        df = df if self._partition == _SINGLE_PARTITION else df.hint("rebalance", _PART)
        writer = df.write.partitionBy(_WHOLE, _PART).option(
            "partitionOverwriteMode", "static"
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(files.join(self.path, f"{version:010d}-{kind}"), mode="overwrite")


def _with_deleted_flag(df: DataFrame, schema: StructType) -> DataFrame:
    columns = [col(field.name).cast(field.dataType) for field in schema]
    return df.select(*columns, lit(False).alias(_DELETED))


def _with_null_safe_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a struct of ``columns`` as a null-safe join key."""
    return df.withColumn(_KEY, struct(*columns))
