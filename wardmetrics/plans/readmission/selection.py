"""Selection of the stays eligible for a readmission study.

Study year N covers the file for year N, plus the January and February discharges in the next
year's file, which capture readmissions of patients discharged in December.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from wardmetrics.functions.dates import year_range
from wardmetrics.functions.logic import is_in, lookup
from wardmetrics.functions.stays import is_service_stay, has_valid_chaining
from wardmetrics.functions.text import starts_with_any
from wardmetrics.plans.coding.diagnoses import with_palliative_diagnosis
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData

STUDY_YEARS = year_range(2012, 2023)
FOLLOW_UP_MONTHS = (1, 2)

# Prefixes of the case groups excluded from readmission studies.
EXCLUDED_GROUPS = {
    "obstetrics, newborns and transplants": ("14", "15", "27"),
    "sessions and grouping errors": ("28", "90"),
    "sessions filed as stays": (
        "11K02",
        "17M05",
        "17M06",
        "17K04",
        "17K05",
        "17K06",
        "17K08",
        "17K09",
        "23M09",
    ),
    "cataract surgery": ("02C05", "02C12"),
}
PALLIATIVE_GROUPS = ("23Z02Z", "23Z02T")

# Classification version by study year, from before versions were named after their year.
LETTERED_VERSIONS = {2012: "11E", 2013: "11F", 2014: "11G", 2015: "11G"}
FIRST_YEARLY_VERSION = 2015

STAY_COLUMNS = [
    "study_year",
    *STAY_KEY,
    "patient_id",
    "admit_date",
    "discharge_date",
    "entry_mode",
    "exit_mode",
    "los_days",
    "discharge_year",
    "discharge_month",
    "sex",
    "age",
    "residence",
    "ghm",
    "palliative",
]


def select_study_files(data: HospitalData, years: Sequence[int]) -> HospitalData:
    return data.of_files({*years, *(year + 1 for year in years)})


def get_valid_links(data: HospitalData) -> DataFrame:
    """Return the linkage records with a non-null patient id and valid chaining."""
    valid_links = data.stay_links.where(
        col("patient_id").isNotNull() & has_valid_chaining()
    )
    return valid_links.select(*STAY_KEY, "patient_id", "admit_date", "discharge_date")


def get_classification_version(study_year: int, file_year: int) -> str:
    """Return the case group classification version that a study year uses for a file year."""
    if file_year < FIRST_YEARLY_VERSION or file_year == study_year:
        return LETTERED_VERSIONS.get(study_year, str(file_year))
    return str(file_year)


def get_linked_stays(data: HospitalData, years: Sequence[int]) -> DataFrame:
    """Return one row per study year and validly linked stay in its period, for all case groups."""
    data = select_study_files(data, years)
    file_year = col("file_year")
    previous_year = col("file_year") - 1
    in_current_study = file_year.isin(list(years))
    in_previous_study = previous_year.isin(list(years)) & is_in(
        col("discharge_month"), FOLLOW_UP_MONTHS
    )
    stays = data.without_duplicates(data.stays).where(
        ~is_service_stay() & (in_current_study | in_previous_study)
    )
    study_years = array(
        when(in_current_study, file_year), when(in_previous_study, previous_year)
    )
    return (
        stays.drop("ghm")
        .join(get_valid_links(data), STAY_KEY)
        .withColumn("study_year", explode(study_years))
        .dropna(subset="study_year")
    )


def get_study_stays(data: HospitalData, years: Sequence[int]) -> DataFrame:
    """Return linked stays outside the excluded groups, with the study's ``ghm`` and ``palliative``.

    A stay with no regrouping in the study's classification version is kept, with a null ``ghm``.
    """
    data = select_study_files(data, years)
    case_groups = _get_case_groups(data, years)
    # Keep the version predicate out of the equi-join key so all joins share one partitioning.
    key_conditions = [col(name) == col(f"group_{name}") for name in STAY_KEY]
    is_same_year = col("study_year") == col("file_year")
    version_matches = when(is_same_year, col("for_own_year")).otherwise(
        col("for_year_before")
    )

    excluded_prefixes = [
        prefix for prefixes in EXCLUDED_GROUPS.values() for prefix in prefixes
    ]
    stays = (
        get_linked_stays(data, years)
        .join(case_groups, [*key_conditions, version_matches], "left")
        .drop(*[name for name in case_groups.columns if name != "ghm"])
        .where(~starts_with_any(col("ghm"), excluded_prefixes))
    )
    is_palliative = col("palliative") | is_in(col("ghm"), PALLIATIVE_GROUPS)
    return with_palliative_diagnosis(stays, data).withColumn(
        "palliative", is_palliative
    )


def _get_case_groups(data: HospitalData, years: Sequence[int]) -> DataFrame:
    """Return the regroupings used by the study of their file year or of the previous year."""

    def matches_study_version(year_offset: int) -> Column:
        versions = {
            y + year_offset: get_classification_version(y, y + year_offset)
            for y in years
        }
        return col("ghm_version") == lookup(col("file_year"), versions)

    return data.regroupings.select(
        *[col(name).alias(f"group_{name}") for name in STAY_KEY],
        matches_study_version(0).alias("for_own_year"),
        matches_study_version(1).alias("for_year_before"),
        "ghm",
    ).where(col("for_own_year") | col("for_year_before"))


def readmission_stays(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Select each study year's validly linked stays, with their case group and a palliative flag.

    Duplicate submissions, services for other facilities and ``EXCLUDED_GROUPS`` are filtered out.
    A stay that ends in January or February also appears under the previous study year.
    """
    return get_study_stays(HospitalData(spark, data_dir), years).select(*STAY_COLUMNS)
