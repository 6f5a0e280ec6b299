"""Placeholder ids that do not identify a unique patient. They change with each pseudonymisation."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from wardmetrics.functions.stays import PLACEHOLDER_PATIENTS
from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage import files

# A short, comma-separated list of placeholder ids.
PLACEHOLDERS_SETTING = "spark.wardmetrics.placeholderPatients"
# Path to a Parquet table of any size, with additional placeholder ids in its patient_id column.
PLACEHOLDER_TABLE_SETTING = "spark.wardmetrics.placeholderTable"


@dataclass(frozen=True)
class Placeholders:
    """Placeholder ids: ``listed`` is inlined in the plan; ``table`` is joined, never collected."""

    listed: tuple[str, ...] = PLACEHOLDER_PATIENTS
    table: str | None = None

    @classmethod
    def of_session(
        cls, spark: SparkSession, listed: Iterable[str] | None = None
    ) -> "Placeholders":
        """Load placeholders from the session config. ``listed`` overrides only the inline ids."""
        if listed is None:
            setting = spark.conf.get(
                PLACEHOLDERS_SETTING, ",".join(PLACEHOLDER_PATIENTS)
            )
            listed = filter(None, map(str.strip, setting.split(",")))
        return cls(
            tuple(sorted(listed)),
            spark.conf.get(PLACEHOLDER_TABLE_SETTING, None) or None,
        )

    def exclude(self, df: DataFrame) -> DataFrame:
        """Drop rows whose ``patient_id`` is null or a placeholder."""
        df = df.where(self._unlisted)
        if self.table is None:
            return df
        return self._join(df, self.stored(df.sparkSession), "left_anti").select(
            *df.columns
        )

    def flag_usable(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``usable`` column that is true for rows ``exclude`` would keep."""
        if self.table is None:
            return df.withColumn("usable", self._unlisted)
        ids_df = (
            self.stored(df.sparkSession).distinct().withColumn("_stored", lit(True))
        )
        is_usable = (self._unlisted & isnull("_stored")).alias("usable")
        return self._join(df, ids_df, "left").select(*df.columns, is_usable)

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the ``patient_id`` column of the placeholder table."""
        return spark.read.parquet(self.table).select("patient_id")

    def fingerprint(self, spark: SparkSession) -> list[str]:
        """Return the inline ids and the table's fingerprint, for change detection."""
        return [
            *self.listed,
            *([files.fingerprint(spark, self.table)] if self.table else []),
        ]

    @property
    def _unlisted(self) -> Column:
        patient_id = col("patient_id")
        return patient_id.isNotNull() & ~patient_id.isin(list(self.listed))

    @staticmethod
    def _join(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
        # A streaming DataFrame cannot be sampled for skewed keys, so it uses a plain join.
        join_fn = DataFrame.join if df.isStreaming else lookup_join
        return join_fn(df, ids_df, ["patient_id"], how)
