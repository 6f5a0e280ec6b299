"""Expressions to parse and classify ``ghm``, a stay's six-character case group code."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, when

# GHM roots classified as surgical even though their care code is not C.
SURGICAL_ROOTS = ("03K02", "05K14", "11K07", "12K06", "09Z02", "14Z08", "23Z03")


def major(ghm: Column | str = "ghm") -> Column:
    return substring(ghm, 1, 2)


def kind_of_care(ghm: Column | str = "ghm") -> Column:
    """Extract the care code: C (surgical), K (interventional), M or Z (medical)."""
    return substring(ghm, 3, 1)


def root(ghm: Column | str = "ghm") -> Column:
    return substring(ghm, 1, 5)


def severity(ghm: Column | str = "ghm") -> Column:
    return substring(ghm, 6, 1)


def care_type() -> Column:
    """Classify a stay: CJ/CH (same-day/overnight surgery), X0/XH (medical), PI (interventional)."""
    care_code = kind_of_care()
    los_days = col("los_days")
    is_surgical = care_code == "C"
    is_medical = care_code.isin("M", "Z")
    return (
        when(care_code == "K", "PI")
        .when(is_surgical & (los_days == 0), "CJ")
        .when(is_surgical & (los_days > 0), "CH")
        .when(is_medical & (los_days == 0), "X0")
        .when(is_medical & (los_days > 0), "XH")
        .otherwise("other")
    )
