SELECT file_year, coalesce(major, 'all') AS major, coalesce(care_type, 'all') AS care_type,
       count(*) AS stay_count, count(*) FILTER (exit_mode = '9') AS deaths,
       avg(los_days) AS mean_los
FROM (
    SELECT *, coalesce(left(ghm, 2), 'unknown') AS major,
           CASE WHEN ghm[3] = 'C' AND los_days = 0 THEN 'CJ'
                WHEN ghm[3] = 'C' AND los_days > 0 THEN 'CH'
                WHEN ghm[3] IN ('M', 'Z') AND los_days = 0 THEN 'X0'
                WHEN ghm[3] IN ('M', 'Z') AND los_days > 0 THEN 'XH'
                WHEN ghm[3] = 'K' THEN 'PI'
                ELSE 'other' END AS care_type
    FROM stays
    WHERE facility_id NOT IN (SELECT code FROM code_lists WHERE list_name = 'duplicate_facility')
) s
GROUP BY file_year, ROLLUP (s.major, s.care_type)
