"""The Charlson comorbidity index.

A set of categories is encoded as an integer bitmask in which category ``c`` is bit ``c - 1``.
Masks are merged with ``bit_or``, a fixed-width aggregate that Spark applies before the shuffle,
so each stay or person needs only one integer regardless of the number of evidence rows.
"""

import operator
from collections.abc import Mapping
from enum import IntEnum
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    getbit,
    lit,
    sequence,
    shiftright,
    when,
)


class Category(IntEnum):
    INFARCTION = 1
    HEART_FAILURE = 2
    VASCULAR = 3
    STROKE = 4
    DEMENTIA = 5
    LUNG = 6
    CONNECTIVE_TISSUE = 7
    ULCER = 8
    MILD_LIVER = 9
    DIABETES = 10
    HEMIPLEGIA = 11
    RENAL = 12
    COMPLICATED_DIABETES = 13
    CANCER = 14
    SEVERE_LIVER = 15
    METASTASIS = 16
    HIV = 17


CATEGORIES = [category.value for category in Category]

# Points per category, in category order.
WEIGHTS = dict(
    zip(CATEGORIES, (1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 2, 2, 2, 3, 6, 4), strict=True)
)

# Minimum ages for 1, 2, 3, 4 and 5 points.
AGE_THRESHOLDS = (50, 61, 71, 81, 91)

# Comorbidities that upgrade diabetes to complicated diabetes.
DIABETES_COMPLICATIONS = (Category.INFARCTION, Category.STROKE, Category.RENAL)

# Maps each mild category to the severe category that supersedes it.
SEVERE_FORMS = {
    Category.MILD_LIVER: Category.SEVERE_LIVER,
    Category.DIABETES: Category.COMPLICATED_DIABETES,
    Category.CANCER: Category.METASTASIS,
}


def _bits(*categories: int) -> int:
    return sum(1 << (category - 1) for category in categories)


def category_mask(category: Column) -> Column:
    """Return the bitmask for one category, or 0 if it is not a valid Charlson category."""
    is_valid = category.between(CATEGORIES[0], CATEGORIES[-1])
    return when(is_valid, call_function("shiftleft", lit(1), category - 1)).otherwise(0)


def has_any_category(mask: Column, *categories: int) -> Column:
    return mask.bitwiseAND(_bits(*categories)) != 0


def has(mask: Column, category: Column) -> Column:
    return getbit(mask, category - 1) == 1


def all_categories() -> Column:
    return sequence(lit(CATEGORIES[0]), lit(CATEGORIES[-1]))


def category_flags(mask: Column) -> dict[str, Column]:
    """Return a 0/1 indicator column per category, named ``cat_1`` to ``cat_17``."""
    return {f"cat_{c}": shiftright(mask, c - 1).bitwiseAND(1) for c in CATEGORIES}


def score(mask: Column, weights: Mapping[int, int] = WEIGHTS) -> Column:
    """Sum the weights of the categories in ``mask``. A null mask scores 0."""
    mask = coalesce(mask, lit(0))
    by_weight: dict[int, list[int]] = {}
    for category, weight in weights.items():
        by_weight.setdefault(weight, []).append(category)
    terms = [
        weight * bit_count(mask.bitwiseAND(_bits(*c)))
        for weight, c in by_weight.items()
    ]
    return reduce(operator.add, terms, lit(0))


def age_points(age: Column, default_points: int = 0) -> Column:
    """Return one point per age threshold reached, or ``default_points`` if under 50 or null."""
    points = reduce(
        operator.add, [(age >= min_age).cast("int") for min_age in AGE_THRESHOLDS]
    )
    return when(age >= AGE_THRESHOLDS[0], points).otherwise(default_points)


def diabetes_is_complicated(mask: Column) -> Column:
    return has_any_category(mask, Category.DIABETES) & has_any_category(
        mask, *DIABETES_COMPLICATIONS
    )


def corrected(mask: Column) -> Column:
    """Upgrade diabetes with complications, then clear mild categories superseded by severe ones."""
    upgrade_bit = when(
        diabetes_is_complicated(mask), _bits(Category.COMPLICATED_DIABETES)
    )
    upgraded_mask = mask.bitwiseOR(upgrade_bit.otherwise(0))
    superseded_bits = [
        when(has_any_category(upgraded_mask, severe), _bits(mild)).otherwise(0)
        for mild, severe in SEVERE_FORMS.items()
    ]
    return upgraded_mask.bitwiseAND(bitwise_not(reduce(operator.add, superseded_bits)))
