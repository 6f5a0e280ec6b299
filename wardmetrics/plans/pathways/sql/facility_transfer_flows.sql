-- uses: dated_stays
SELECT a.facility_id AS from_facility, b.facility_id AS to_facility, count(*) AS transfers,
       count(*) FILTER (exit_mode IN ('0', '6', '7')) AS declared,
       count(DISTINCT a.patient_id) AS patients
FROM (FROM dated_stays LEFT JOIN stays USING (file_year, facility_id, stay_id)) a
JOIN dated_stays b ON b.patient_id = a.patient_id AND b.seq = a.seq + 1
WHERE b.facility_id <> a.facility_id AND b.admit_date <= a.discharge_date
GROUP BY ALL
