-- uses: duplicate_ids, stay_categories
SELECT file_year, score, count(*) AS stay_count, count(*) FILTER (exit_mode = '9') AS deaths,
       count(*) FILTER (exit_mode = '9') / count(*) AS death_rate, avg(los_days) AS mean_los
FROM (
    SELECT file_year, facility_id, stay_id, exit_mode, los_days,
           coalesce(sum(weight), 0)::INT AS score
    FROM stays LEFT JOIN stay_categories USING (file_year, facility_id, stay_id)
    WHERE facility_id NOT IN (FROM duplicate_ids)
    GROUP BY ALL
)
GROUP BY ALL
