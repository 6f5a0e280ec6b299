"""Stay sampling for coding audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, greatest, lit

from wardmetrics.operators.sampling import stratified_sample
from wardmetrics.sources.schemas import FACILITY_KEY, STAY_KEY
from wardmetrics.sources.tables import HospitalData


def coding_audit_sample(
    spark: SparkSession,
    data_dir: str,
    one_in_n: int = 100,
    min_stays: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible sample of stays, stratified by facility and year, with sampling weights.

    The sampling rate is ``1 / one_in_n``, with at least ``min_stays`` per stratum if available.
    """
    return stratified_sample(
        HospitalData(spark, data_dir).stays.select(*STAY_KEY),
        strata=FACILITY_KEY,
        key=STAY_KEY,
        sample_size=lambda stay_count: greatest(
            ceil(stay_count / one_in_n), lit(min_stays)
        ),
        seed=seed,
    )
