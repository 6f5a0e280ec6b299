SELECT list_name, category, e.code,
       count(*) FILTER (trim(d.code, ' ') = e.code) AS exact_rows,
       count(d.code) AS prefix_rows,
       count(DISTINCT (file_year, facility_id, stay_id)) FILTER (d.code IS NOT NULL) AS stay_count
FROM (SELECT DISTINCT * FROM code_lists) e
LEFT JOIN diagnoses d ON starts_with(trim(d.code, ' '), e.code)
WHERE list_name IN ('stay_comorbidity', 'person_comorbidity')
GROUP BY ALL
