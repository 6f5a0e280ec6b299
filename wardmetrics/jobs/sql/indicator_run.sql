-- uses: readmission_surgical_cohort, readmission_medical_cohort, bed_occupancy_weekly
-- uses: surgery_volume_tables, same_day_surgery_index, stay_comorbidity_score
-- uses: study_population, person_conditions
SELECT 'readmission_surgical_cohort' AS job, count(*) AS row_count FROM readmission_surgical_cohort
UNION ALL SELECT 'readmission_medical_cohort', count(*) FROM readmission_medical_cohort
UNION ALL SELECT 'bed_occupancy_weekly', count(*) FROM bed_occupancy_weekly
UNION ALL SELECT 'surgery_volume_tables', count(*) FROM surgery_volume_tables
UNION ALL SELECT 'same_day_surgery_index', count(*) FROM same_day_surgery_index
UNION ALL SELECT 'stay_comorbidity_score', count(*) FROM stay_comorbidity_score
UNION ALL SELECT 'study_population', count(*) FROM study_population
UNION ALL SELECT 'person_conditions', count(*) FROM person_conditions
