-- uses: flagged_links
SELECT file_year, facility_id, count(*) AS stay_count,
       count(*) FILTER (l.chained) AS chained,
       count(*) FILTER (l.valid) AS valid,
       count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (usable AND patient_id IN (SELECT patient_id FROM beneficiaries))
           AS registered,
       count(DISTINCT patient_id) FILTER (usable) AS patients,
       avg(l.chained::INT) AS chained_share
FROM flagged_links l
GROUP BY file_year, facility_id
