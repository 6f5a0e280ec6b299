-- uses: study_population
SELECT DISTINCT person_id, patient_id FROM study_population
