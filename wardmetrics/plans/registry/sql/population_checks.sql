-- uses: study_population
SELECT 'id_status' AS check_name, id_status AS label, fictitious, count(*) AS frequency
FROM study_population GROUP BY id_status, fictitious
UNION ALL
SELECT 'department', department, NULL, count(*) FROM study_population GROUP BY department
UNION ALL
SELECT 'sex', sex, NULL, count(*) FROM study_population GROUP BY sex
