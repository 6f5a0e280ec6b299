"""Readmission cohort pipeline: histories, base table, index stays and per-patient outcomes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from wardmetrics.functions.logic import any_of, holds, is_in
from wardmetrics.functions.stays import is_admitted_from_home
from wardmetrics.operators import histories as scan
from wardmetrics.operators.histories import Histories
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.operators.skew import HotKeys
from wardmetrics.plans.readmission import rules, selection
from wardmetrics.plans.readmission.rules import CohortRules
from wardmetrics.plans.readmission.selection import STUDY_YEARS
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize

# The highest-cardinality column comes first, which lets Spark sort on a short prefix of the key.
PATIENT_KEY = ["patient_id", "study_year", "cohort"]
STAY_ORDER = ["admit_date", "discharge_date", "exit_mode", *STAY_KEY]

BASE_COLUMNS = [
    "study_year",
    *STAY_KEY,
    "patient_id",
    "admit_date",
    "discharge_date",
    "entry_mode",
    "exit_mode",
    "ghm",
    "seq",
    "gap_prev",
    "gap_next",
    "follow_up",
    "year_stays",
    "excluded",
]
COHORT_COLUMNS = [
    "patient_id",
    "couple",
    *STAY_KEY,
    "admit_date",
    "discharge_date",
    "ghm",
    "gap_days",
]

# Values of ``couple``, which encodes a stay's role in the cohort.
LONE_INDEX, PAIRED_INDEX, READMISSION = 0, 1, 2


@dataclass(frozen=True)
class ReadmissionStudy:
    """A readmission study pipeline that processes multiple years and cohort definitions at once.

    Years and cohorts are columns, so the input is read and joined once, and all the steps share
    one shuffle by patient. The later steps can also start from a materialized ``base`` table.

    Attributes:
        keep: Additional ``stays`` columns to pass through every step.
        days: The maximum gap, in days, for a stay to count as a readmission.
    """

    data: HospitalData
    years: Sequence[int] = STUDY_YEARS
    cohorts: Sequence[CohortRules] = (rules.SURGICAL,)
    keep: Sequence[str] = ()
    days: int = rules.READMISSION_DAYS

    def __post_init__(self) -> None:
        if len({cohort.name for cohort in self.cohorts}) != len(self.cohorts):
            raise ValueError("The cohorts of one study need different names")

    def histories(self) -> DataFrame:
        """Return all selected stays, sequenced per patient, before filtering on ``in_base``."""
        return self._placed().rows.select(*self._base_columns, "in_base")

    def base(self) -> DataFrame:
        """Return stays discharged in the study year, plus candidate readmissions from the next."""
        return self._placed().rows.where("in_base").select(*self._base_columns)

    def explained_base(self) -> DataFrame:
        """Return ``base`` with the next stay's discharge year and the exclusion reasons.

        Each reason in ``rules.get_exclusion_conditions`` adds a stay-level flag of the same name,
        and a ``<reason>_stays`` count of the patient's flagged stays in the study year.
        """
        reasons = list(rules.get_exclusion_conditions())
        extra_scans = {
            f"{r}_stays": scan.count_in_group(col("in_year") & col(r)) for r in reasons
        }
        extra_scans["next_discharge_year"] = scan.following("discharge_year")
        sequenced_stays = self._placed([*reasons, "discharge_year"], **extra_scans).rows
        return sequenced_stays.where("in_base").select(
            *self._base_columns, *reasons, *extra_scans
        )

    def index_stays(self, base: DataFrame | None = None) -> DataFrame:
        """Return all index stays with ``readmitted`` and readmission columns as ``next_<name>``.

        The readmission is the patient's next admission from home, if it falls within ``days``;
        intermediate transfers are skipped. ``gap_days`` is the time from discharge to readmission.
        """
        return self._paired(base).rows

    def numbered_index_stays(self) -> DataFrame:
        """Number ``index_stays`` per patient, overall and among readmitted stays (0 otherwise)."""
        readmitted = col("readmitted")
        numbered_stays = self._paired().scan(
            number=scan.position(), pairs=scan.count_before(readmitted)
        )
        return numbered_stays.with_columns(
            index_number=col("number").cast("int"),
            pair_number=when(readmitted, col("pairs") + 1).otherwise(0).cast("int"),
        ).rows

    def outcomes(self, base: DataFrame | None = None) -> DataFrame:
        """Return each patient's first index stay with a readmission, or else their first one."""
        return get_top_rows(
            self.index_stays(base), PATIENT_KEY, [desc("readmitted"), "seq"]
        )

    def cohort(self, base: DataFrame | None = None) -> DataFrame:
        """Unpivot ``outcomes`` to one row per stay, with the stay's role in ``couple``."""
        readmitted = col("readmitted")
        index_stay = struct(
            when(readmitted, PAIRED_INDEX).otherwise(LONE_INDEX).alias("couple"),
            *self._stay_columns,
            lit(None).cast("int").alias("gap_days"),
        )
        readmission = struct(
            lit(READMISSION).alias("couple"),
            *[col(f"next_{name}").alias(name) for name in self._stay_columns],
            "gap_days",
        )
        stays = when(readmitted, array(index_stay, readmission)).otherwise(
            array(index_stay)
        )
        return self.outcomes(base).select(*PATIENT_KEY, inline(stays))

    def _cohort_stays(self, carry: Sequence[str]) -> DataFrame:
        """Return one row per cohort and stay in its histories, with only the required columns."""
        discharge_year = col("discharge_year")
        in_follow_up_months = is_in(col("discharge_month"), selection.FOLLOW_UP_MONTHS)
        exclusions = rules.get_exclusion_conditions()
        stays = selection.get_study_stays(self.data, self.years).withColumns(exclusions)
        stays = stays.select(
            "study_year",
            "patient_id",
            "entry_mode",
            *dict.fromkeys([*self._stay_columns, *carry]),
            discharge_year.eqNullSafe(col("study_year")).alias("in_year"),
            (
                discharge_year.eqNullSafe(col("study_year") + 1) & in_follow_up_months
            ).alias("in_follow_up"),
            any_of(map(col, exclusions)).alias("barred"),
        )
        if self._hot_patients:
            # Hot and non-hot keys are read separately, so materialize to avoid recomputing joins.
            stays = materialize(stays)
        cohort_names = array(
            *[when(cohort.in_history(), cohort.name) for cohort in self.cohorts]
        )
        return stays.withColumn("cohort", explode(cohort_names)).dropna(subset="cohort")

    def _placed(self, carry: Sequence[str] = (), **extra_scans: scan.Scan) -> Histories:
        in_year = col("in_year")
        in_follow_up = col("in_follow_up")
        has_exclusion = col("barred")
        sequenced_stays = self._by_patient(self._cohort_stays(carry)).scan(
            seq=scan.position(),
            previous_discharge=scan.previous("discharge_date"),
            next_admission=scan.following("admit_date"),
            year_stays=scan.count_in_group(in_year),
            barred_stays=scan.count_in_group(in_year & has_exclusion),
            earlier_in_year=scan.count_before(in_year),
            earlier_in_follow_up=scan.count_before(in_follow_up),
            **extra_scans,
        )
        gap_prev = datediff("admit_date", "previous_discharge")
        is_first_follow_up = (
            in_follow_up
            & (col("earlier_in_follow_up") == 0)
            & (col("earlier_in_year") > 0)
        )
        follow_up = (
            is_first_follow_up
            & ~has_exclusion
            & is_admitted_from_home()
            & self._soon_after(gap_prev)
        )
        return sequenced_stays.with_columns(
            seq=col("seq").cast("int"),
            gap_prev=gap_prev,
            gap_next=datediff("next_admission", "discharge_date"),
            follow_up=follow_up,
            excluded=col("barred_stays") > 0,
            in_base=in_year | follow_up,
        )

    def _paired(self, base: DataFrame | None = None) -> Histories:
        stays = (
            self._placed().where("in_base") if base is None else self._by_patient(base)
        )
        lead_scans = {
            f"next_{name}": scan.following(name) for name in self._stay_columns
        }
        gap_days = datediff("next_admit_date", "discharge_date")
        may_be_index = self._per_cohort(
            lambda cohort: lit(cohort.readmission_may_be_index)
        )
        readmitted = self._soon_after(gap_days) & (may_be_index | ~col("next_is_index"))
        return (
            stays.where(~col("excluded") & is_admitted_from_home())
            .with_columns(
                is_index=self._per_cohort(lambda cohort: cohort.is_index(self.days))
            )
            .scan(**lead_scans, next_is_index=scan.following("is_index"))
            .where("is_index")
            .with_columns(
                readmitted=readmitted,
                gap_days=when(readmitted, gap_days),
                **{name: when(readmitted, col(name)) for name in lead_scans},
            )
        )

    def _by_patient(self, stays: DataFrame) -> Histories:
        return Histories.of(stays, PATIENT_KEY, STAY_ORDER, self._hot_patients)

    @cached_property
    def _hot_patients(self) -> HotKeys:
        links = selection.get_valid_links(
            selection.select_study_files(self.data, self.years)
        )
        return HotKeys.find(links, "patient_id")

    @property
    def _stay_columns(self) -> list[str]:
        return [*STAY_ORDER, "ghm", *self.keep]

    @property
    def _base_columns(self) -> list[str]:
        return ["cohort", *BASE_COLUMNS, *self.keep]

    def _soon_after(self, gap_days: Column) -> Column:
        return holds(gap_days.between(1, self.days))

    def _per_cohort(self, rule: Callable[[CohortRules], Column]) -> Column:
        return coalesce(*[when(col("cohort") == c.name, rule(c)) for c in self.cohorts])


def get_index_readmission_pairs(
    data: HospitalData, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """Return the surgical index stays for ``years``, each paired with its readmission if any."""
    study = ReadmissionStudy(data, years)
    return study.numbered_index_stays().select(
        "study_year",
        *STAY_KEY,
        "patient_id",
        "index_number",
        "pair_number",
        "readmitted",
        *[f"next_{name}" for name in STAY_KEY],
        "gap_days",
    )


def readmission_pairs(
    spark: SparkSession, data_dir: str, years: Sequence[int] = STUDY_YEARS
) -> DataFrame:
    """List every surgical index stay, not only a patient's first, with its readmission if any."""
    return get_index_readmission_pairs(HospitalData(spark, data_dir), years)


def legacy_readmission_cohorts(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEARS[0]
) -> DataFrame:
    """Build both cohorts under the legacy index rules, to reconcile previously published figures.

    These rules ignore the surgical roots, and allow a medical index stay even when the next stay
    starts on or before its discharge date.
    """
    legacy_rules = (rules.LEGACY_SURGICAL, rules.LEGACY_MEDICAL)
    study = ReadmissionStudy(HospitalData(spark, data_dir), [year], legacy_rules)
    return study.cohort().select("cohort", *COHORT_COLUMNS)
