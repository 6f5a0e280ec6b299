-- uses: judged_stays
WITH placed AS (
    SELECT *, (row_number() OVER history)::INT AS seq,
           (admit_date - lag(discharge_date) OVER history)::INT AS gap_prev,
           (lead(admit_date) OVER history - discharge_date)::INT AS gap_next
    FROM judged_stays
    WINDOW history AS (
        PARTITION BY study_year, patient_id
        ORDER BY admit_date NULLS FIRST, discharge_date NULLS FIRST, exit_mode NULLS FIRST,
                 file_year, facility_id, stay_id)
), patients AS (
    SELECT study_year, patient_id,
           count(*) FILTER (discharge_year = study_year) AS year_stays,
           bool_or(barred) FILTER (discharge_year = study_year) AS excluded,
           min(seq) FILTER (discharge_year = study_year) AS first_of_year,
           min(seq) FILTER (discharge_year = study_year + 1 AND discharge_month IN (1, 2))
               AS first_of_next
    FROM placed
    GROUP BY study_year, patient_id
)
SELECT study_year, file_year, facility_id, stay_id, patient_id, admit_date, discharge_date,
       entry_mode, exit_mode, ghm, seq, gap_prev, gap_next,
       discharge_year <> study_year AS follow_up, year_stays, excluded
FROM placed JOIN patients USING (study_year, patient_id)
WHERE discharge_year = study_year
   OR (seq = first_of_next AND seq > first_of_year AND NOT barred AND entry_mode = '8'
       AND gap_prev BETWEEN 1 AND 30)
