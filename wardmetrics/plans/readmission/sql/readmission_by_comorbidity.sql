-- uses: all_cohorts, id_crosswalk, person_comorbidity_score
SELECT CASE WHEN score = 0 THEN '0' WHEN score <= 2 THEN '1-2' WHEN score <= 4 THEN '3-4'
            WHEN score >= 5 THEN '5+' ELSE 'unknown' END AS band,
       count(*) AS patients, sum(couple)::BIGINT AS readmitted, avg(couple) AS rate
FROM all_cohorts
LEFT JOIN (
    SELECT patient_id, max(score) AS score
    FROM id_crosswalk JOIN person_comorbidity_score USING (person_id)
    WHERE patient_id NOT IN ('xxxxxxxxxxxxxxxxx', 'BXXXXXXXXXXXXXXXX')
    GROUP BY patient_id
) USING (patient_id)
WHERE cohort = 'surgical' AND study_year = 2017 AND couple < 2 AND NOT legacy
GROUP BY ALL
