"""Cross-table consistency checks for the stay tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    isnull,
    lit,
    split,
    when,
)

from wardmetrics.functions.dates import format_ddmmyyyy
from wardmetrics.functions.logic import concat_matching_labels
from wardmetrics.functions.stays import unit_order
from wardmetrics.operators.skew import HotKeys, repartition_unless_skewed, lookup_join
from wardmetrics.sources.schemas import FACILITY_KEY, STAY_KEY
from wardmetrics.sources.tables import HospitalData

# Tables whose stay key is a foreign key to ``stays``.
DETAIL_TABLES = ("stay_links", "unit_segments", "diagnoses", "stay_acts")


def validate_stays(data: HospitalData) -> DataFrame:
    """Return ``stays`` with a comma-separated ``failed_checks`` column, empty for valid rows.

    Comparisons with null values do not count as failures.
    """
    links = data.stay_links.select(
        *STAY_KEY, "admit_date", "discharge_date", "admit_text", "discharge_text"
    )
    segments = repartition_unless_skewed(
        data.unit_segments, HotKeys.find(data.unit_segments, *STAY_KEY)
    )
    segments = segments.groupBy(*STAY_KEY).agg(
        count("*").alias("passages"),
        count_distinct(unit_order()).alias("orders"),
        when(count("unit_days") == count("*"), F.sum("unit_days")).alias("unit_nights"),
    )
    facilities = data.facilities.withColumn("listed", lit(True))
    stays = (
        lookup_join(data.stays, facilities, FACILITY_KEY, "left")
        .join(links.withColumn("linked", lit(True)), STAY_KEY, "left")
        .join(segments, STAY_KEY, "left")
    )

    def has_date_text_mismatch(prefix: str) -> Column:
        return col(f"{prefix}_text") != format_ddmmyyyy(f"{prefix}_date")

    nights = datediff("discharge_date", "admit_date")
    failed_checks = concat_matching_labels(
        no_link=isnull("linked"),
        no_unit=isnull("passages"),
        unknown_facility=isnull("listed"),
        missing_date=col("linked") & nights.isNull(),
        reversed_dates=nights < 0,
        date_text=has_date_text_mismatch("admit") | has_date_text_mismatch("discharge"),
        stay_length=col("los_days") != nights,
        unit_days=col("unit_nights") != nights,
        unit_order=col("orders") != col("passages"),
        late_file=col("discharge_year") != col("file_year"),
    )
    return stays.select(*data.stays.columns, failed_checks.alias("failed_checks"))


def orphan_keys(data: HospitalData) -> DataFrame:
    """Return detail-table stay keys missing from ``stays``, marked as failing ``no_stay``."""
    detail_keys = reduce(
        DataFrame.union, [data.table(name).select(*STAY_KEY) for name in DETAIL_TABLES]
    )
    # Avoid an anti-join: Spark would push it below the distinct and shuffle every row of a hot key.
    known_keys = data.stays.select(*STAY_KEY, lit(True).alias("known"))
    orphans = (
        detail_keys.distinct().join(known_keys, STAY_KEY, "left").where(isnull("known"))
    )
    return orphans.select(*STAY_KEY, lit("no_stay").alias("failed_checks"))


def explode_failed_checks(validated_stays: DataFrame) -> DataFrame:
    """Return one row per stay key and failed check."""
    return validated_stays.select(
        *STAY_KEY, explode(split("failed_checks", ",")).alias("check_name")
    )
