"""Eligibility rules for index stays and their readmissions."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, instr, lit, substring

from wardmetrics.functions.case_groups import SURGICAL_ROOTS
from wardmetrics.functions.logic import holds, is_in
from wardmetrics.functions.stays import (
    DEATH_MODE,
    TRANSFER_MODES,
    is_admitted_from_home,
)
from wardmetrics.functions.text import starts_with_any

READMISSION_DAYS = 30
ADULT_AGE = 18

# Prefixes of foreign or overseas-territory residence codes, and the suffix of an imprecise code.
OUTSIDE_RESIDENCES = ("99", "9E", "9G", "9H", "9J")
IMPRECISE_RESIDENCE = "999"


def get_exclusion_conditions() -> dict[str, Column]:
    """Return named conditions for stays whose outcome is unobservable or unrelated to quality."""
    residence = col("residence")
    return {
        "palliative": col("palliative"),
        "under_age": ~holds(col("age") >= ADULT_AGE),
        "lives_outside": starts_with_any(residence, OUTSIDE_RESIDENCES),
        "imprecise_home": substring(residence, 3, 3).eqNullSafe(IMPRECISE_RESIDENCE),
    }


@dataclass(frozen=True)
class CohortRules:
    """The definition of a readmission cohort.

    Attributes:
        name: The value of the ``cohort`` column.
        surgical: Whether index stays are surgical or non-surgical.
        excludes_patients: If true, any stay that meets an exclusion condition excludes its patient,
            and follow-up extends into the next year. If false, such stays and stays from other
            years are filtered out before gaps are computed.
        readmission_may_be_index: Whether an index stay can also be a readmission.
        match_roots: Whether ``SURGICAL_ROOTS`` count as surgery.
        transfer_by_dates: Whether a stay counts as ending in a transfer when the next stay starts
            on or before its discharge date, regardless of its exit mode.
    """

    name: str
    surgical: bool
    excludes_patients: bool
    readmission_may_be_index: bool
    match_roots: bool = True
    transfer_by_dates: bool = True

    def in_history(self) -> Column:
        if self.excludes_patients:
            return lit(True)
        return col("in_year") & ~col("barred")

    def is_index(self, washout_days: int) -> Column:
        """Match home-to-home stays of the cohort's type with no prior stay in ``washout_days``."""
        transferred_or_died = is_in(col("exit_mode"), [*TRANSFER_MODES, DEATH_MODE])
        if self.transfer_by_dates:
            transferred_or_died |= holds(col("gap_next") <= 0)
        has_recent_stay = holds(col("gap_prev") <= washout_days)
        return (
            ~col("follow_up")
            & self._right_kind()
            & is_admitted_from_home()
            & ~transferred_or_died
            & ~has_recent_stay
        )

    def _right_kind(self) -> Column:
        ghm = col("ghm")
        c_position = coalesce(instr(ghm, "C"), lit(0))
        has_surgical_root = starts_with_any(
            ghm, SURGICAL_ROOTS if self.match_roots else ()
        )
        return (
            (c_position > 1) | has_surgical_root
            if self.surgical
            else (c_position == 0) & ~has_surgical_root
        )


SURGICAL = CohortRules(
    "surgical", surgical=True, excludes_patients=True, readmission_may_be_index=True
)
MEDICAL = CohortRules(
    "medical", surgical=False, excludes_patients=False, readmission_may_be_index=False
)

# Less strict definitions used for previously published figures.
LEGACY_SURGICAL = replace(SURGICAL, match_roots=False)
LEGACY_MEDICAL = replace(MEDICAL, match_roots=False, transfer_by_dates=False)
