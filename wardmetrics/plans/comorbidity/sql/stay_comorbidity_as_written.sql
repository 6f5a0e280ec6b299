-- uses: stay_comorbidity_score, stay_diagnoses_wide, category_weights
WITH written AS (
    SELECT file_year, facility_id, stay_id, sum(weight)::INT AS points
    FROM (
        SELECT DISTINCT file_year, facility_id, stay_id, category, weight
        FROM (SELECT *, unnest(codes[:20]) AS code FROM stay_diagnoses_wide)
        JOIN code_lists USING (code)
        JOIN category_weights USING (category)
        WHERE list_name = 'stay_comorbidity'
    )
    GROUP BY ALL
)
SELECT file_year, facility_id, stay_id, coalesce(points, 0) AS written_score,
       coalesce(points, 0) + CASE age_points WHEN 0 THEN 2 ELSE age_points END AS written_with_age,
       score_with_age
FROM stay_comorbidity_score LEFT JOIN written USING (file_year, facility_id, stay_id)
