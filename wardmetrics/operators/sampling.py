"""Exact-size stratified sampling that neither sorts a stratum nor depends on row order."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    log1p,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from wardmetrics.operators.skew import lookup_join
from wardmetrics.storage.scratch import materialize

# Hash bands widen by this factor, so they are few overall but narrow for the low hashes sampled.
_BAND_GROWTH = 1.1


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: Sequence[str],
    sample_size: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size(n)`` of the n rows in each stratum; add ``stratum_size`` and ``weight``.

    The rows with the lowest hashes of their unique ``key`` are selected. A histogram of hash bands
    identifies the few bands that contain those rows, and only those are ranked, each separately.
    The ``strata`` columns must not be null.
    """
    hashed_df = df.withColumn("_lot", shiftrightunsigned(xxhash64(lit(seed), *key), 1))
    hashed_df = hashed_df.withColumn(
        "_band", floor(log1p("_lot") / math.log(_BAND_GROWTH))
    )
    band_key = [*strata, "_band"]

    window = Window.partitionBy(*strata)
    selected_bands = (
        hashed_df.groupBy(*band_key)
        .count()
        .select(
            *band_key,
            F.sum("count").over(window).alias("stratum_size"),
            (F.sum("count").over(window.orderBy("_band")) - col("count")).alias(
                "_lower_lots"
            ),
        )
        .withColumn("_wanted", least(sample_size(col("stratum_size")), "stratum_size"))
        .where(col("_lower_lots") < col("_wanted"))
    )
    rank_in_band = row_number().over(
        Window.partitionBy(*band_key).orderBy("_lot", *key)
    )
    weight = (col("stratum_size") / col("_wanted")).alias("weight")
    return (
        lookup_join(hashed_df, materialize(selected_bands), band_key, "inner")
        .withColumn("_place", col("_lower_lots") + rank_in_band)
        .where(col("_place") <= col("_wanted"))
        .select(*df.columns, "stratum_size", weight)
    )
