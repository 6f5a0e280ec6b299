"""Stay diagnoses, combined from the three source tables."""

from collections.abc import Callable
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    lit,
    ltrim,
    size,
    sort_array,
    substring,
    trim,
    upper,
    when,
)

from wardmetrics.functions.reshape import explode_rows
from wardmetrics.functions.stays import NO_SUMMARY, UNCODED, unit_order
from wardmetrics.functions.text import trim_to_null
from wardmetrics.operators.skew import HotKeys, salted_join
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData

PALLIATIVE_CARE = "Z515"


class DiagnosisType(IntEnum):
    PRINCIPAL = 1
    RELATED = 2
    UNIT_PRINCIPAL = 3
    UNIT_RELATED = 4
    ASSOCIATED = 5


# Missing-value placeholders that are specific to one diagnosis type.
_PLACEHOLDERS_BY_TYPE = {
    DiagnosisType.PRINCIPAL: NO_SUMMARY,
    DiagnosisType.ASSOCIATED: "xxxx",
}


def get_all_diagnoses(
    data: HospitalData, sift: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return one row per recorded diagnosis, with its ``dx_type`` and trimmed ``code``.

    Duplicate diagnoses are kept. Placeholders and the stays of duplicate facilities are dropped.
    To select only some codes, pass a filter as ``sift``; it is applied before any shuffle.
    """
    stays = data.without_duplicates(data.stays)
    stay_dx = _unpivot_diagnoses(
        stays, principal_dx=DiagnosisType.PRINCIPAL, related_dx=DiagnosisType.RELATED
    )
    associated_dx = _unpivot_diagnoses(
        data.without_duplicates(data.diagnoses), code=DiagnosisType.ASSOCIATED
    )

    segments = data.unit_segments.where(unit_order().isNotNull())
    unit_dx = _unpivot_diagnoses(
        segments,
        unit_order().alias("unit_order"),
        principal_dx=DiagnosisType.UNIT_PRINCIPAL,
        related_dx=DiagnosisType.UNIT_RELATED,
    )
    hot_keys = HotKeys.find(segments, *STAY_KEY)
    other_unit_dx = (
        salted_join(
            sift(unit_dx), stays.select(*STAY_KEY, "main_unit"), STAY_KEY, hot=hot_keys
        )
        .where(_is_other_unit("unit_order"))
        .drop("unit_order", "main_unit")
    )
    return sift(stay_dx).unionByName(other_unit_dx).unionByName(sift(associated_dx))


def with_palliative_diagnosis(stays: DataFrame, data: HospitalData) -> DataFrame:
    """Add a ``palliative`` flag based on associated and non-main-unit diagnoses (case-insensitive).

    Checking only a stay's first and last palliative units is enough: if any palliative unit differs
    from the main unit, one of these two does.
    """
    associated_stays = (
        data.diagnoses.where(_is_palliative("code")).select(*STAY_KEY).distinct()
    )
    palliative_units = (
        data.unit_segments.where(
            _is_palliative("principal_dx") | _is_palliative("related_dx")
        )
        .groupBy(*STAY_KEY)
        .agg(
            F.min(unit_order()).alias("first_unit"),
            F.max(unit_order()).alias("last_unit"),
        )
    )
    has_palliative_dx = (
        isnotnull("associated")
        | _is_other_unit("first_unit")
        | _is_other_unit("last_unit")
    )
    return (
        stays.join(
            associated_stays.withColumn("associated", lit(True)), STAY_KEY, "left"
        )
        .join(palliative_units, STAY_KEY, "left")
        .select(*stays.columns, has_palliative_dx.alias("palliative"))
    )


def get_associated_codes(diagnoses: DataFrame) -> DataFrame:
    """Return trimmed associated diagnosis codes, dropping nulls and blanks."""
    return diagnoses.select(*STAY_KEY, trim_to_null("code").alias("code")).dropna(
        subset="code"
    )


def _is_palliative(column: str) -> Column:
    return upper(substring(ltrim(column), 1, len(PALLIATIVE_CARE))) == PALLIATIVE_CARE


def _is_other_unit(order_col: str) -> Column:
    """Check that a unit is not the ``main_unit``, whose diagnoses are already on the stay record."""
    main_order = trim(substring("main_unit", 1, 2)).try_cast("int")
    return isnotnull(order_col) & ~main_order.eqNullSafe(col(order_col))


def _unpivot_diagnoses(
    df: DataFrame, *extra_cols: Column, **dx_types: DiagnosisType
) -> DataFrame:
    """Unpivot the given diagnosis columns into rows, dropping nulls, blanks and placeholders."""
    entries = []
    for column, dx_type in dx_types.items():
        code = trim(column)
        is_valid = ~code.isin("", UNCODED, _PLACEHOLDERS_BY_TYPE.get(dx_type, UNCODED))
        entries.append(dict(dx_type=lit(dx_type.value), code=when(is_valid, code)))
    first_entry_fields = [value.alias(name) for name, value in entries[0].items()]
    fields = first_entry_fields if len(entries) == 1 else [explode_rows(*entries)]
    return df.select(*STAY_KEY, *extra_cols, *fields).dropna(subset="code")


def palliative_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stays with a secondary palliative care diagnosis, including those without a summary."""

    def filter_palliative(df: DataFrame) -> DataFrame:
        is_secondary = col("dx_type") >= DiagnosisType.UNIT_PRINCIPAL.value
        return df.where(is_secondary & _is_palliative("code"))

    return (
        get_all_diagnoses(HospitalData(spark, data_dir), filter_palliative)
        .select(*STAY_KEY)
        .distinct()
    )


def stay_diagnoses_wide(
    spark: SparkSession, data_dir: str, width: int = 20
) -> DataFrame:
    """Return distinct associated diagnoses in wide format, with one row per stay.

    ``codes`` is the full sorted array. ``d1`` to ``d<width>`` repeat its first elements for
    tools that do not support array columns.
    """
    codes_by_stay = (
        get_associated_codes(HospitalData(spark, data_dir).diagnoses)
        .groupBy(*STAY_KEY)
        .agg(sort_array(collect_set("code")).alias("codes"))
    )
    code_cols = [get("codes", index).alias(f"d{index + 1}") for index in range(width)]
    return codes_by_stay.select(
        *STAY_KEY, size("codes").alias("code_count"), "codes", *code_cols
    )


def code_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the associated diagnoses that each comorbidity list entry matches.

    An entry with zero ``prefix_rows`` is unused. ``prefix_rows - exact_rows`` is the number of
    rows that exact matching would miss.
    """
    data = HospitalData(spark, data_dir)
    code_lists = data.code_list("stay_comorbidity", "person_comorbidity")
    code = trim("code")
    matches = (
        code_lists.match_prefixes(data.diagnoses, code, "entry")
        .groupBy("entry")
        .agg(
            count_if(code == col("entry")).alias("exact_rows"),
            count("*").alias("prefix_rows"),
            count_distinct(*STAY_KEY).alias("stay_count"),
        )
        .withColumnRenamed("entry", "code")
    )
    count_cols = ["exact_rows", "prefix_rows", "stay_count"]
    coverage = (
        code_lists.entries.distinct()
        .join(matches, "code", "left")
        .fillna(0, count_cols)
    )
    return coverage.select("list_name", "category", "code", *count_cols)
