-- uses: all_cohorts
WITH index_stays AS (
    SELECT * FROM all_cohorts WHERE couple < 2 AND NOT legacy
)
SELECT cohort, study_year, facility_id, count(*) AS patients, sum(couple)::BIGINT AS readmitted,
       avg(couple) AS rate, national_rate
FROM index_stays
JOIN (SELECT cohort, study_year, avg(couple) AS national_rate FROM index_stays GROUP BY ALL)
     USING (cohort, study_year)
GROUP BY ALL
