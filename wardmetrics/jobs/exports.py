"""Jobs that export derived tables for downstream tools and teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from wardmetrics.operators.histories import Histories, following, position
from wardmetrics.operators.ranking import number_rows
from wardmetrics.operators.skew import HotKeys
from wardmetrics.plans.activity.patients import patient_summaries, patient_totals
from wardmetrics.plans.coding.diagnoses import get_all_diagnoses
from wardmetrics.plans.readmission.study import STAY_ORDER
from wardmetrics.sources.schemas import STAY_KEY
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.outputs import OutputFolder


def diagnoses_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all stay diagnoses to a long-format table partitioned by year.

    ``dx_type`` is 1 for the principal diagnosis, 2 for the related diagnosis, 3 and 4 for their
    equivalents in a unit other than the main one, and 5 for an associated diagnosis.
    """
    diagnoses = get_all_diagnoses(HospitalData(spark, data_dir))
    output = OutputFolder(spark, output_dir)
    return output.replace_partitioned("diagnoses_long", diagnoses, "file_year")


def patient_history_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all patient histories in a fixed global order, to be read in file name order.

    ``row_no`` is the global row number and ``seq`` numbers each patient's stays. Each patient's
    first and last stay and the final row are flagged for consumers that read row by row.
    """
    data = HospitalData(spark, data_dir)
    columns = [*STAY_KEY, "patient_id", "admit_date", "discharge_date"]
    links = data.usable(data.stay_links).select(*columns)
    histories = Histories.of(
        links.join(data.stays.select(*STAY_KEY, "exit_mode"), STAY_KEY, "left"),
        key=["patient_id"],
        order=STAY_ORDER,
        hot=HotKeys.find(links, "patient_id"),
    ).scan(seq=position(), next_file=following("file_year"))
    numbered_df, row_count = number_rows(
        histories.rows, ["patient_id", "seq"], "row_no"
    )
    export_df = numbered_df.select(
        *columns,
        "row_no",
        col("seq").cast("int"),
        (col("seq") == 1).alias("is_first"),
        isnull("next_file").alias("is_last"),
        (col("row_no") == row_count).alias("is_final"),
    )
    return OutputFolder(spark, output_dir).replace("patient_histories", export_df)


def distinct_patients_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patient counts by facility and year, by each separately, and overall.

    The HyperLogLog sketches are written to ``patient_summaries``. Merge them with ``hll_union_agg``
    to count any other combination of facilities and years without rescanning the stays.
    """
    sketches = patient_summaries(HospitalData(spark, data_dir))
    return patient_totals(
        OutputFolder(spark, output_dir).replace("patient_summaries", sketches)
    )
