-- uses: index_candidates
SELECT study_year, file_year, facility_id, stay_id, patient_id,
       (row_number() OVER (PARTITION BY study_year, patient_id ORDER BY seq))::INT AS index_number,
       (readmitted::INT
        * row_number() OVER (PARTITION BY study_year, patient_id, readmitted ORDER BY seq))::INT
           AS pair_number,
       readmitted,
       CASE WHEN readmitted THEN next_file_year END AS next_file_year,
       CASE WHEN readmitted THEN next_facility_id END AS next_facility_id,
       CASE WHEN readmitted THEN next_stay_id END AS next_stay_id,
       CASE WHEN readmitted THEN gap_days END AS gap_days
FROM index_candidates
WHERE cohort = 'surgical' AND NOT legacy
