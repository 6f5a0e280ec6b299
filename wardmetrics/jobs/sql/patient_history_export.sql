-- uses: flagged_links
WITH numbered AS (
    SELECT file_year, facility_id, stay_id, patient_id, admit_date, discharge_date,
           row_number() OVER (
               ORDER BY patient_id, admit_date NULLS FIRST, discharge_date NULLS FIRST,
                        exit_mode NULLS FIRST, file_year, facility_id, stay_id) AS row_no
    FROM flagged_links LEFT JOIN stays USING (file_year, facility_id, stay_id)
    WHERE usable
)
SELECT *, (row_no - min(row_no) OVER patient + 1)::INT AS seq,
       row_no = min(row_no) OVER patient AS is_first,
       row_no = max(row_no) OVER patient AS is_last,
       row_no = max(row_no) OVER () AS is_final
FROM numbered
WINDOW patient AS (PARTITION BY patient_id)
