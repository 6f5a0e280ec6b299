-- uses: category_weights
SELECT DISTINCT file_year, facility_id, stay_id, category, weight
FROM diagnoses
JOIN (
    SELECT d.code, category
    FROM (SELECT DISTINCT code FROM diagnoses) d
    JOIN code_lists e ON list_name = 'stay_comorbidity' AND starts_with(trim(d.code, ' '), e.code)
) USING (code)
JOIN category_weights USING (category)
