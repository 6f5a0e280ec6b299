-- uses: index_candidates
WITH chosen AS (
    SELECT *
    FROM index_candidates
    JOIN (
        SELECT cohort, legacy, study_year, patient_id,
               coalesce(min(seq) FILTER (readmitted), min(seq)) AS seq
        FROM index_candidates
        GROUP BY cohort, legacy, study_year, patient_id
    ) USING (cohort, legacy, study_year, patient_id, seq)
)
SELECT legacy, study_year, cohort, patient_id, readmitted::INT AS couple, file_year, facility_id,
       stay_id, admit_date, discharge_date, ghm, NULL::INT AS gap_days
FROM chosen
UNION ALL
SELECT legacy, study_year, cohort, patient_id, 2, next_file_year, next_facility_id, next_stay_id,
       next_admit_date, next_discharge_date, next_ghm, gap_days
FROM chosen
WHERE readmitted
