-- uses: surgical_passages
-- Volumes at the three grains, under current and legacy counting.
WITH counted AS (
    SELECT false AS legacy, * FROM surgical_passages WHERE place = 1
    UNION ALL
    SELECT true, * FROM surgical_passages
)
SELECT legacy, file_year, 'facility' AS grain, reporting_id, NULL::VARCHAR AS act_code,
       count(*) AS total, count(*) FILTER (same_day) AS same_day
FROM counted
GROUP BY legacy, file_year, reporting_id
UNION ALL
SELECT legacy, file_year, CASE grouping(reporting_id) WHEN 0 THEN 'facility_act' ELSE 'act' END,
       reporting_id, act_code, count(*), count(*) FILTER (same_day)
FROM counted JOIN stay_acts USING (file_year, facility_id, stay_id)
WHERE act_code IS NOT NULL
GROUP BY legacy, file_year, act_code, ROLLUP (reporting_id)
