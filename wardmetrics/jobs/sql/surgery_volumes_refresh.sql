-- uses: surgical_stays
SELECT file_year, reporting_id, count(*) AS total, count(*) FILTER (same_day) AS same_day,
       count(*) FILTER (received_at >= TIMESTAMP '2020-01-01') AS added
FROM surgical_stays JOIN stay_links USING (file_year, facility_id, stay_id)
GROUP BY file_year, reporting_id
