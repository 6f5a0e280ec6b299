"""Tests for record linkage, evaluating proposed patient matches on stays with held-out IDs."""

from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from tests.builders import Tables, write_shuffled_copy
from tests.support import connect_duckdb, rows, count_shuffled_rows, query_rows
from wardmetrics.models import record_linkage
from wardmetrics.models.choice import fit_conditional_logit
from wardmetrics.models.record_linkage import unlinked_stay_recovery
from wardmetrics.sources.schemas import SCHEMAS

HELD_OUT_PREDICATE = """coalesce(patient_id NOT IN ('xxxxxxxxxxxxxxxxx', 'BXXXXXXXXXXXXXXXX')
                       AND day(admit_date) = 15, false)"""
STAYS_CTE = f"""
WITH linked AS (
    SELECT *, year(admit_date) - age AS born, {HELD_OUT_PREDICATE} AS held_out,
           coalesce(patient_id NOT IN ('xxxxxxxxxxxxxxxxx', 'BXXXXXXXXXXXXXXXX'), false)
               AND NOT held_out AS known
    FROM stays JOIN stay_links USING (file_year, facility_id, stay_id)
    WHERE facility_id NOT IN (SELECT code FROM code_lists WHERE list_name = 'duplicate_facility'))
"""
# Correct minus incorrect matches for a baseline that proposes a patient only when exactly one
# matches on facility, sex, residence and birth year (within one year).
BASELINE_SCORE_SQL = f"""{STAYS_CTE}
SELECT sum(points) FROM (
    SELECT if(min(k.patient_id) = h.patient_id, 1, -1) AS points
    FROM linked h JOIN linked k USING (facility_id, sex, residence)
    WHERE h.held_out AND k.known AND abs(h.born - k.born) <= 1
    GROUP BY h.file_year, facility_id, h.stay_id, h.patient_id
    HAVING count(DISTINCT k.patient_id) = 1)
"""


@pytest.fixture(scope="module")
def recovery(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("links")
    return rows(unlinked_stay_recovery(spark, sample_dir, output_dir)), output_dir


def test_proposals_outperform_baseline_on_held_out_stays(spark, sample_dir, recovery):
    proposals, output_dir = recovery
    columns = "file_year, facility_id, stay_id, held_out, patient_id"
    ground_truth = query_rows(
        sample_dir, f"{STAYS_CTE} SELECT {columns} FROM linked WHERE NOT known"
    )
    known_ids = query_rows(
        sample_dir, f"{STAYS_CTE} SELECT patient_id FROM linked WHERE known"
    )
    assert [row[:4] for row in proposals] == [row[:4] for row in ground_truth]
    assert {row[4:] for row in proposals} <= {(None,), *known_ids}

    outcomes = [
        pred[4] and pred[4] == truth[4]
        for pred, truth in zip(proposals, ground_truth)
        if truth[3]
    ]
    correct, incorrect, abstained = map(outcomes.count, (True, False, None))
    assert rows(spark.read.parquet(f"{output_dir}/link_evaluation")) == [
        (correct, incorrect, abstained)
    ]
    assert correct - incorrect > 1.2 * query_rows(sample_dir, BASELINE_SCORE_SQL)[0][0]


def test_proposals_are_independent_of_held_out_ids_return_codes_and_row_order(
    spark, sample_dir, recovery, tmp_path
):
    # Replace the held-out IDs with synthetic ones.
    replacements = f"if({HELD_OUT_PREDICATE}, 'other ' || stay_id, patient_id) AS patient_id, '9' AS nai_ret"
    with connect_duckdb(sample_dir) as conn:
        for name in SCHEMAS:
            columns = f"* REPLACE ({replacements})" if name == "stay_links" else "*"
            conn.sql(f"SELECT {columns} FROM {name}").to_parquet(
                f"{tmp_path}/{name}.parquet"
            )
    folder = write_shuffled_copy(tmp_path, Path(tmp_path, "shuffled"))
    assert rows(unlinked_stay_recovery(spark, folder)) == recovery[0]


def test_finer_blocking_finds_match_among_many_patients_with_same_age_and_residence(
    spark, tmp_path
):
    tables = Tables()
    for patient in range(60):
        for month in (3, 4, 5):
            dates = (f"2020-0{month}-01", f"2020-0{month}-02")
            tables.stay(f"p{patient}", *dates, sex="1", facility_id=f"clinic {patient}")
    unlinked_stays = {
        "p7": ("15", "1", 7),
        None: ("16", "1", 8),
        "xxxxxxxxxxxxxxxxx": ("15", None, 9),
    }
    for patient, (admit_day, sex, clinic) in unlinked_stays.items():
        dates = (f"2020-04-{admit_day}", "2020-04-20")
        tables.stay(patient, *dates, sex=sex, facility_id=f"clinic {clinic}")
    proposals = rows(unlinked_stay_recovery(spark, tables.write(tmp_path)))
    assert [row[3:] for row in proposals] == [
        (True, "p7"),
        (False, "p8"),
        (False, None),
    ]


def test_candidate_pairs_are_compared_without_being_shuffled(spark, tmp_path):
    tables = Tables()
    num_patients = 120
    num_unlinked = 200
    for patient in range(num_patients):
        tables.stay(
            f"p{patient}", "2020-03-01", "2020-03-02", sex="1", age=39 + patient % 3
        )
    for _ in range(num_unlinked):
        tables.stay(None, "2020-04-01", "2020-04-02", sex="1")
    session = spark.newSession()
    folder = tables.write(tmp_path)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    num_shuffled = count_shuffled_rows(
        session, lambda: unlinked_stay_recovery(session, folder)
    )
    assert 0 < num_shuffled < num_patients * num_unlinked / 4


def test_deduplicating_long_histories_preserves_match_probabilities(
    spark, sample_dir, recovery, tmp_path, monkeypatch
):
    monkeypatch.setattr(record_linkage, "_LONG_HISTORY", 2)
    unlinked_stay_recovery(spark, sample_dir, tmp_path)
    actual_df, expected_df = (
        spark.read.parquet(f"{path}/proposed_links") for path in (tmp_path, recovery[1])
    )
    assert rows(actual_df) == rows(expected_df)


def test_proposes_no_match_without_linked_stays(spark, tmp_path):
    tables = Tables()
    tables.stay("p", "2020-04-15", "2020-04-16", sex="1")
    proposals_df = unlinked_stay_recovery(spark, tables.write(tmp_path))
    assert rows(proposals_df, "held_out", "proposed_id") == [(True, None)]


def test_conditional_logit_recovers_true_weights():
    rng = np.random.default_rng(6)
    weights = np.array([-2.0, -0.5, 1.5])
    features = rng.integers(0, 3, (30_000, 3))
    utilities = np.column_stack([weights[features], np.zeros(len(features))])
    chosen = (utilities + rng.gumbel(size=utilities.shape)).argmax(axis=1)[
        :, None
    ] == range(3)
    case_ids = np.repeat(np.arange(len(features)), 3)
    assert fit_conditional_logit(
        features.reshape(-1, 1), case_ids, chosen.ravel(), 3
    ) == approx(weights, abs=0.1)
