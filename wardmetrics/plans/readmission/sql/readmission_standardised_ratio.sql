-- uses: all_cohorts
SELECT study_year, facility_id, count(*) AS patients, sum(couple)::BIGINT AS observed,
       sum(stratum_rate) AS expected, sum(couple) / nullif(sum(stratum_rate), 0) AS ratio
FROM (
    SELECT study_year, facility_id, couple,
           avg(couple) OVER (PARTITION BY study_year, sex, floor(age / 10), left(c.ghm, 5))
               AS stratum_rate
    FROM all_cohorts c JOIN stays USING (file_year, facility_id, stay_id)
    WHERE cohort = 'surgical' AND couple < 2 AND NOT legacy
)
GROUP BY ALL
