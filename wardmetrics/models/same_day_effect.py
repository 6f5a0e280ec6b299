"""Estimate the effect of same-day surgery on readmission risk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from wardmetrics.functions import charlson
from wardmetrics.functions.case_groups import major, root
from wardmetrics.functions.stays import same_day, has_valid_dates
from wardmetrics.models.readmission import build_index_examples
from wardmetrics.models.training import Z_95
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.plans.readmission.selection import STUDY_YEARS, select_study_files
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData


def matched_risk_difference(
    stays: DataFrame, strata: Sequence[str], by: str
) -> DataFrame:
    """Compare ``readmitted`` rates between ``same_day`` and overnight stays within each stratum.

    Returns one row per value of ``by``, which must be one of the ``strata``, plus an ``all`` row.
    Uses the Mantel-Haenszel risk difference with Sato's variance, which is valid for strata of any
    size. Notation follows those papers: x1 of n1 same-day stays and x0 of n0 others have the event.
    """
    treated = col("same_day")
    event = col("readmitted")
    contingency_tables = stays.groupBy(*strata).agg(
        count_if(treated).alias("n1"),
        count_if(~treated).alias("n0"),
        count_if(treated & event).alias("x1"),
        count_if(~treated & event).alias("x0"),
    )
    n1, n0, x1, x0 = (col(name).cast("double") for name in ("n1", "n0", "x1", "x0"))
    n = n1 + n0
    weight = F.sum(n1 * n0 / n)
    difference = try_divide(F.sum((x1 * n0 - x0 * n1) / n), weight)
    p = F.sum((n1 * n1 * x0 - n0 * n0 * x1 + n1 * n0 * (n0 - n1) / 2) / (n * n))
    q = F.sum((x1 * (n0 - x0) + x0 * (n1 - x1)) / (2 * n))
    margin = try_divide(Z_95 * sqrt(greatest(difference * p + q, lit(0.0))), weight)
    crude_difference = try_divide(F.sum(x1), F.sum(n1)) - try_divide(
        F.sum(x0), F.sum(n0)
    )
    return (
        contingency_tables.rollup(by)
        .agg(
            F.sum("n1").alias("same_day_stays"),
            F.sum("n0").alias("overnight_stays"),
            F.sum(when(n1 * n0 > 0, n).otherwise(0))
            .cast("long")
            .alias("matched_stays"),
            crude_difference.alias("crude_difference"),
            difference.alias("risk_difference"),
            (difference - margin).alias("difference_low"),
            (difference + margin).alias("difference_high"),
            try_divide(F.sum(x1 * n0 / n), F.sum(x0 * n1 / n)).alias("risk_ratio"),
        )
        .fillna("all", [by])
    )


def same_day_effect_on_readmission(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Estimate whether same-day surgery changes 30-day readmission, overall and per major category.

    Same-day patients are younger and healthier, so ``crude_difference`` is biased in favour of
    same-day surgery. Index stays are therefore stratified by main procedure, twenty-year age band
    and comorbidity band. The main procedure is the one recorded most often, falling back to the
    case group root. Unmeasured confounders, such as surgeons' judgement, may still bias the result.
    """
    data = HospitalData(spark, data_dir)
    procedures = select_study_files(data, years).stay_acts.dropna(subset="act_code")
    procedures = procedures.groupBy(*STAY_KEY, "act_code").count()
    main_procedures = get_top_rows(procedures, STAY_KEY, [desc("count"), "act_code"])
    strata = {
        "major": major(),
        "procedure": coalesce("act_code", root()),
        "age_band": floor(col("age") / 20),
        "comorbidity_band": least(ceil(charlson.score(col("mask")) / 2), lit(2)),
    }
    stays = (
        build_index_examples(data, years)
        .where(has_valid_dates())
        .join(main_procedures, STAY_KEY, "left")
        .withColumns({"same_day": same_day(), **strata})
    )
    return matched_risk_difference(stays, list(strata), by="major")
