-- uses: flagged_links
SELECT file_year, facility_id, stay_id, patient_id, admit_date, discharge_date, chained,
       row_number() OVER (
           PARTITION BY patient_id
           ORDER BY admit_date, discharge_date, file_year, facility_id, stay_id) AS seq
FROM flagged_links
WHERE usable AND NOT copied AND admit_date <= discharge_date
