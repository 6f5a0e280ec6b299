-- uses: flagged_links
SELECT c.file_year, c.facility_id, c.stay_id, count(o.stay_id) AS originals,
       min(o.facility_id) AS original_facility_id,
       first(o.stay_id ORDER BY o.facility_id, o.stay_id) AS original_stay_id
FROM (FROM flagged_links WHERE copied) c
LEFT JOIN (FROM flagged_links WHERE usable AND NOT copied) o
     USING (file_year, patient_id, admit_date, discharge_date)
GROUP BY ALL
