"""Patient flows between departments of residence and departments of care."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wardmetrics.functions.stays import department
from wardmetrics.operators.as_of import join_as_of
from wardmetrics.operators.ranking import share_of_group
from wardmetrics.operators.skew import HotKeys
from wardmetrics.sources.tables import HospitalData


def patient_flows_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays by department of residence and department of care.

    Residence comes from the patient's latest registry record as of admission, with ties broken by
    the lowest department code. ``share`` is relative to all stays for that year and residence.
    """
    data = HospitalData(spark, data_dir)
    stays = (
        data.usable(data.without_duplicates(data.stay_links))
        .where(col("admit_date").isNotNull())
        .select(
            "patient_id",
            "admit_date",
            "file_year",
            department().alias("care_department"),
        )
    )
    records = data.usable(data.beneficiaries)
    records = records.dropna(subset=["department", "updated_on"])
    residences = records.groupBy(
        "patient_id", col("updated_on").alias("admit_date")
    ).agg(F.min("department").alias("home_department"))
    hot_keys = HotKeys.find(
        stays.select("patient_id").union(records.select("patient_id")), "patient_id"
    )
    return (
        join_as_of(
            stays, residences, ["patient_id"], "admit_date", "home_department", hot_keys
        )
        .fillna("unknown", ["home_department"])
        .groupBy("file_year", "home_department", "care_department")
        .agg(count("*").alias("stay_count"))
        .withColumn(
            "share", share_of_group("stay_count", "file_year", "home_department")
        )
    )
