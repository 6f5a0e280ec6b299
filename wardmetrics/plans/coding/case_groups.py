"""Case group resolution across classification versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc

from wardmetrics.functions.case_groups import root
from wardmetrics.functions.logic import holds
from wardmetrics.operators.ranking import get_top_rows
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData


def case_group_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's latest non-null case group by version, falling back to the original one.

    ``ghm_version`` is null when the original group is used. ``root_changed`` flags stays whose
    root changed after regrouping.
    """
    data = HospitalData(spark, data_dir)
    latest_groups = get_top_rows(
        data.regroupings.dropna(subset="ghm"), STAY_KEY, [desc("ghm_version")]
    )
    original_groups = data.stays.select(*STAY_KEY, col("ghm").alias("filed_ghm"))
    return original_groups.join(latest_groups, STAY_KEY, "left").select(
        *STAY_KEY,
        coalesce("ghm", "filed_ghm").alias("ghm"),
        "ghm_version",
        holds(root("ghm") != root("filed_ghm")).alias("root_changed"),
    )
