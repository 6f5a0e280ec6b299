-- uses: surgical_stays
SELECT file_year, reporting_id, count(*) AS total, count(*) FILTER (same_day) AS same_day
FROM surgical_stays
GROUP BY file_year, reporting_id
