-- uses: all_cohorts
SELECT * EXCLUDE (legacy, study_year) FROM all_cohorts WHERE study_year = 2012 AND legacy
