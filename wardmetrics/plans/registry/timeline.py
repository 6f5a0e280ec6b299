"""Chronological timeline of all known events for each person."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, get, lit

from wardmetrics.operators.histories import Histories, position, previous
from wardmetrics.operators.skew import HotKeys, many_to_many_join
from wardmetrics.sources.tables import HospitalData
from wardmetrics.storage.scratch import materialize

# Event kinds, in their sort order within a day.
EVENT_KINDS = ("stay", "registration", "finding")


def person_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered timeline of each person's stays, chronic-illness registrations and claims.

    ``detail`` is the facility, the registered code or the claim's origin. A stay appears for
    every person linked to its patient id. Events with a null date are dropped.
    """
    data = HospitalData(spark, data_dir)
    person_links = data.usable(data.beneficiaries).select("patient_id", "person_id")
    stay_links = data.usable(data.stay_links)
    stay_links = stay_links.select("patient_id", "admit_date", "facility_id")
    stays = many_to_many_join(
        stay_links, person_links.distinct(), HotKeys.find(person_links, "patient_id")
    )
    # Skew on person_id only shows after this join, so materialize it before sampling for hot keys.
    stays = materialize(stays.drop("patient_id"))
    sources = [
        stays.select("person_id", "admit_date", "facility_id"),
        data.long_term_conditions.select("person_id", "start_date", "code"),
        data.care_findings.select("person_id", "care_date", "origin"),
    ]
    tagged_sources = [
        source.toDF("person_id", "event_date", "detail").withColumn(
            "kind", lit(kind_index)
        )
        for kind_index, source in enumerate(sources)
    ]
    events = reduce(DataFrame.unionByName, tagged_sources).dropna(subset="event_date")
    timeline = Histories.of(
        events, ["person_id"], ["event_date", "kind", "detail"]
    ).scan(seq=position(), previous_date=previous("event_date"))
    return timeline.rows.select(
        "person_id",
        col("seq").cast("int"),
        "event_date",
        get(lit(list(EVENT_KINDS)), "kind").alias("kind"),
        "detail",
        datediff("event_date", "previous_date").alias("days_since"),
    )
