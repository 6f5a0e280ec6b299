-- uses: duplicate_ids, flagged_links, readmission_stays, readmission_base, all_cohorts
SELECT study_year, stage, count(*) AS stay_count,
       count(*) / sum(count(*)) OVER (PARTITION BY study_year) AS share
FROM (
    SELECT study_year,
           CASE WHEN facility_id IN (FROM duplicate_ids) THEN 'duplicate_facility'
                WHEN stay_type = 'B' THEN 'type_b'
                WHEN l.patient_id IS NULL OR NOT l.chained THEN 'unlinked'
                WHEN r.patient_id IS NULL THEN 'case_group'
                WHEN b.patient_id IS NULL THEN 'other_year'
                WHEN b.excluded THEN 'excluded_patient'
                WHEN c.couple IS NULL THEN 'not_selected'
                WHEN c.couple < 2 THEN 'index'
                ELSE 'readmission' END AS stage
    FROM (SELECT *, file_year AS study_year FROM stays WHERE file_year BETWEEN 2012 AND 2023)
    LEFT JOIN flagged_links l USING (file_year, facility_id, stay_id)
    LEFT JOIN readmission_stays r USING (study_year, file_year, facility_id, stay_id)
    LEFT JOIN readmission_base b USING (study_year, file_year, facility_id, stay_id)
    LEFT JOIN (FROM all_cohorts WHERE cohort = 'surgical' AND NOT legacy) c
         USING (study_year, file_year, facility_id, stay_id)
)
GROUP BY study_year, stage
