-- uses: all_cohorts
SELECT cohort, gap_days, count(*) AS readmissions, count(*) FILTER (moved) AS elsewhere,
       max(reached) AS share_so_far
FROM (
    SELECT cohort, r.gap_days, r.facility_id <> i.facility_id AS moved,
           cume_dist() OVER (PARTITION BY cohort ORDER BY r.gap_days) AS reached
    FROM all_cohorts i JOIN all_cohorts r USING (legacy, study_year, cohort, patient_id)
    WHERE i.couple = 1 AND r.couple = 2 AND NOT legacy
)
GROUP BY ALL
