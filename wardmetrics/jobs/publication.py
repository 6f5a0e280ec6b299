"""Jobs that anonymise tables for release. Each runs disclosure checks before writing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from wardmetrics.operators.anonymity import generalise
from wardmetrics.operators.suppression import SheetLayout
from wardmetrics.plans.surgery.volumes import SURGERY_YEARS, count_volumes
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder
from wardmetrics.storage.scratch import materialize

# No published figure may represent this many patients or fewer.
SMALL_COUNT_THRESHOLD = 10

# Each sheet holds procedure counts for one year and code, or stay counts when the code is null.
VOLUME_SHEETS = SheetLayout(
    ["file_year", "act_code"], "reporting_id", parts=["same_day", "other"]
)

# Attributes that could re-identify a patient in the research extract, mapped to columns of stays.
QUASI_IDENTIFIERS = {
    "year": "file_year",
    "sex": "sex",
    "age": "age",
    "residence": "residence",
    "nights": "los_days",
}
RANGE_COLUMNS = [
    f"{name}_{bound}" for name in QUASI_IDENTIFIERS for bound in ("low", "high")
]


class DisclosureError(RuntimeError):
    """Raised when a table fails a disclosure check before release."""


def surgery_volumes_publication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = SURGERY_YEARS,
    small_count: int = SMALL_COUNT_THRESHOLD,
    least_values: int | None = None,
) -> DataFrame:
    """Publish surgical volumes, suppressing small counts so they cannot be derived from totals.

    Returns one row per positive ``total``, ``same_day`` or ``other`` count for a facility, or for
    all facilities when ``reporting_id`` is null. ``published`` is null for suppressed counts.
    Overwrites the ``public_volumes`` table. The ``small`` flag is returned but not written, as it
    would distinguish primary suppressions from the secondary ones that protect them.

    Knowing that suppressed counts are positive still lets a reader narrow some of them down; see
    ``surgery_volumes_audit``. If ``least_values`` is set (at most ``small_count``), national totals
    are also suppressed wherever a count would otherwise have fewer possible values than that.
    """
    counts = _compute_volume_counts(HospitalData(spark, data_dir).of_files(years))
    cells = _build_volume_cells(counts, small_count, least_values)

    public_df = cells.drop("small")
    _raise_on_disclosure(
        public_df.where(col("published") <= small_count), "A small count is not hidden"
    )
    _raise_on_disclosure(
        VOLUME_SHEETS.exposed(public_df),
        "A hidden count can be worked out from the sums",
    )
    sort_columns = [*VOLUME_SHEETS.key, VOLUME_SHEETS.line, "measure"]
    OutputFolder(spark, output_dir).replace("public_volumes", public_df, sort_columns)
    return cells


def surgery_volumes_audit(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = SURGERY_YEARS,
    small_count: int = SMALL_COUNT_THRESHOLD,
    least_values: int | None = None,
) -> DataFrame:
    """Compute the bounds that can be inferred for each suppressed count in the published volumes.

    Returns one row per cell that ``surgery_volumes_publication`` suppresses with the same settings.
    The feasible range is ``low`` to ``high``, with a null ``high`` if there is no upper bound.
    Equal bounds mean that the count is disclosed.
    """
    counts = _compute_volume_counts(HospitalData(spark, data_dir).of_files(years))
    return VOLUME_SHEETS.ranges(
        counts, _build_volume_cells(counts, small_count, least_values)
    )


def research_stay_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    small_count: int = SMALL_COUNT_THRESHOLD,
) -> DataFrame:
    """Write a k-anonymous stay extract with over ``small_count`` patients per equivalence class.

    Year, sex, age, residence and nights are generalised to the ranges of each stay's class.
    Overwrites ``research_stays`` with only those ranges and the case group, sorted so that row
    order leaks nothing. The returned rows include the stay key and are for the data custodian only.
    """
    data = HospitalData(spark, data_dir)
    links = data.usable(data.stay_links).select(*STAY_KEY, "patient_id")
    quasi_identifiers = [
        col(column).alias(name) for name, column in QUASI_IDENTIFIERS.items()
    ]
    stays = data.without_duplicates(data.stays).select(
        *STAY_KEY, "ghm", *quasi_identifiers
    )
    stays = materialize(stays.join(links, STAY_KEY))
    generalised_df = materialize(
        generalise(stays, list(QUASI_IDENTIFIERS), "patient_id", small_count + 1)
    )

    patient_counts = generalised_df.groupBy(*RANGE_COLUMNS).agg(
        count_distinct("patient_id").alias("patients")
    )
    _raise_on_disclosure(
        patient_counts.where(col("patients") <= small_count),
        "Some ranges cover too few patients",
    )
    output_columns = [*RANGE_COLUMNS, "ghm"]
    OutputFolder(spark, output_dir).replace(
        "research_stays", generalised_df.select(*output_columns), output_columns
    )
    return generalised_df.select(
        *STAY_KEY,
        *RANGE_COLUMNS,
        col("class_rows").alias("class_stays"),
        col("class_subjects").alias("class_patients"),
    )


def _compute_volume_counts(data: HospitalData) -> DataFrame:
    volumes = count_volumes(data)
    counts = volumes.facility_act.unionByName(
        volumes.facility, allowMissingColumns=True
    )
    return materialize(counts.withColumn("other", col("total") - col("same_day")))


def _build_volume_cells(
    counts: DataFrame, small_count: int, least_values: int | None
) -> DataFrame:
    cells = materialize(VOLUME_SHEETS.suppress(counts, small_count))
    if least_values:
        cells = materialize(VOLUME_SHEETS.widen(counts, cells, least_values))
        underprotected_cells = VOLUME_SHEETS.narrow(counts, cells, least_values)
        _raise_on_disclosure(
            underprotected_cells,
            f"A hidden count has fewer than {least_values} possible values",
        )
    return cells


def _raise_on_disclosure(violations: DataFrame, reason: str) -> None:
    """Raise on any violation. The error omits the rows, as logs are less protected than tables."""
    if not violations.isEmpty():
        raise DisclosureError(f"{reason}; nothing was written")
