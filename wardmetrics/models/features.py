"""Case-level model features derived from the ``age``, ``sex``, ``ghm`` and ``mask`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, col, floor

from wardmetrics.functions import case_groups, charlson


def decades_over_60() -> Column:
    return (col("age") - 60) / 10


def categorical_case_features(*extra_cols: str) -> dict[str, Column]:
    """Return sex, age band, the case group root and its two parent categories.

    The parent categories let rare roots share an effect with related roots.
    """
    return {
        "root": case_groups.root(),
        "major": case_groups.major(),
        "kind": case_groups.kind_of_care(),
        "decade": floor(col("age") / 10),
        **{name: col(name) for name in ("sex", *extra_cols)},
    }


def numeric_case_features(**extra_features: Column) -> dict[str, Column]:
    """Return scaled age, the Charlson score and the number of comorbidities."""
    mask = col("mask")
    comorbidity_features = {
        "score": charlson.score(mask),
        "conditions": bit_count(mask),
    }
    return {"age": decades_over_60(), **comorbidity_features, **extra_features}
