-- uses: all_cohorts
SELECT * EXCLUDE (legacy, study_year, cohort)
FROM all_cohorts
WHERE cohort = 'medical' AND study_year = 2012 AND NOT legacy
