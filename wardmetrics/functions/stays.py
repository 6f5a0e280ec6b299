"""Constants and column expressions for coded fields in stays, linkage records and unit segments."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, trim, upper, when

from wardmetrics.sources.schemas import CHAINING_CODES, VALIDITY_CODES

# Entry and exit modes.
HOME_MODE = "8"
DEATH_MODE = "9"
TRANSFER_MODES = ("0", "6", "7")

MALE, FEMALE = "1", "2"

# Stay type for a service performed on behalf of another facility, which reports the stay itself.
SERVICE_STAY_TYPE = "B"

# Standard pseudonyms for an unknown patient. Unrelated people share these IDs.
PLACEHOLDER_PATIENTS = ("xxxxxxxxxxxxxxxxx", "BXXXXXXXXXXXXXXXX")

# Sentinel values for a diagnosis that was not coded or whose summary is missing.
UNCODED = "XXXX"
NO_SUMMARY = "RSSABS"

# First file year in which the unit segment order column is named rum_order instead of um_order.
UNIT_ORDER_RENAMED_IN = 2020


def _all_checks_passed(return_codes: Iterable[str]) -> Column:
    return reduce(operator.and_, [col(code).eqNullSafe("0") for code in return_codes])


def has_valid_chaining() -> Column:
    """Return whether a linkage record passed the checks for chaining a patient's stays."""
    return _all_checks_passed(CHAINING_CODES)


def has_valid_linkage() -> Column:
    """Return whether a linkage record passed the registry linkage checks."""
    return _all_checks_passed(VALIDITY_CODES)


def has_valid_dates() -> Column:
    """Return true where both dates are non-null and admission is on or before discharge."""
    return col("admit_date") <= col("discharge_date")


def same_day() -> Column:
    return col("admit_date").isNotNull() & col("admit_date").eqNullSafe(
        col("discharge_date")
    )


def is_admitted_from_home() -> Column:
    return col("entry_mode").eqNullSafe(HOME_MODE)


def died() -> Column:
    return col("exit_mode").eqNullSafe(DEATH_MODE)


def is_service_stay() -> Column:
    return col("stay_type").eqNullSafe(SERVICE_STAY_TYPE)


def department(facility_id: Column | str = "facility_id") -> Column:
    return substring(facility_id, 1, 2)


def unit_order() -> Column:
    """Return a unit segment's position in its stay, supporting both yearly file schemas."""
    uses_new_schema = col("file_year") >= UNIT_ORDER_RENAMED_IN
    return when(uses_new_schema, col("rum_order")).otherwise(col("um_order"))


def bed_type(unit_type: Column | str = "unit_type") -> Column:
    """Extract the unit type prefix under which the unit's beds are reported."""
    return substring(unit_type, 1, 3)


def normalise_diagnosis(code: Column | str) -> Column:
    """Trim and uppercase a diagnosis code, mapping blanks and sentinel values to null."""
    code = upper(trim(code))
    return when(~code.isin("", UNCODED, NO_SUMMARY), code)
