-- uses: dated_stays
WITH RECURSIVE walk AS (
    SELECT patient_id, seq, true AS is_index, 1 AS index_number, discharge_date AS index_end
    FROM dated_stays
    WHERE seq = 1
    UNION ALL
    SELECT s.patient_id, s.seq, admit_date > index_end + 30,
           index_number + (admit_date > index_end + 30)::INT,
           CASE WHEN admit_date > index_end + 30 THEN discharge_date ELSE index_end END
    FROM walk w JOIN dated_stays s ON s.patient_id = w.patient_id AND s.seq = w.seq + 1
)
SELECT file_year, facility_id, stay_id, patient_id, is_index, index_number,
       CASE WHEN NOT is_index THEN (admit_date - index_end)::INT END AS days_after_index
FROM dated_stays JOIN walk USING (patient_id, seq)
