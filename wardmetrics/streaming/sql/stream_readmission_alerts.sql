-- uses: dated_stays
WITH chain AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY seq) AS place
    FROM dated_stays
    WHERE chained
)
SELECT s.file_year, s.facility_id, s.stay_id, s.patient_id,
       (s.admit_date - p.discharge_date)::INT AS gap_days, p.file_year AS previous_file_year,
       p.facility_id AS previous_facility_id, p.stay_id AS previous_stay_id
FROM (FROM chain JOIN stays USING (file_year, facility_id, stay_id) WHERE entry_mode = '8') s
JOIN chain p ON p.patient_id = s.patient_id AND p.place = s.place - 1
WHERE s.admit_date - p.discharge_date BETWEEN 1 AND 30
