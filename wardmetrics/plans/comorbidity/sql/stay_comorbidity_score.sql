-- uses: flagged_links, stay_categories
WITH scored AS (
    SELECT file_year, facility_id, stay_id, patient_id, list(coalesce(category, 0)) AS found,
           coalesce(sum(weight), 0)::INT AS score,
           CASE WHEN age > 90 THEN 5 WHEN age > 80 THEN 4 WHEN age > 70 THEN 3
                WHEN age > 60 THEN 2 WHEN age >= 50 THEN 1 ELSE 0 END AS age_points
    FROM stays
    JOIN flagged_links USING (file_year, facility_id, stay_id)
    SEMI JOIN diagnoses USING (file_year, facility_id, stay_id)
    LEFT JOIN stay_categories USING (file_year, facility_id, stay_id)
    WHERE file_year = 2023 AND usable AND valid
      AND patient_id IN (SELECT patient_id FROM beneficiaries)
    GROUP BY ALL
)
SELECT file_year, facility_id, stay_id, patient_id,
       (1 IN found)::INT AS cat_1, (2 IN found)::INT AS cat_2, (3 IN found)::INT AS cat_3,
       (4 IN found)::INT AS cat_4, (5 IN found)::INT AS cat_5, (6 IN found)::INT AS cat_6,
       (7 IN found)::INT AS cat_7, (8 IN found)::INT AS cat_8, (9 IN found)::INT AS cat_9,
       (10 IN found)::INT AS cat_10, (11 IN found)::INT AS cat_11, (12 IN found)::INT AS cat_12,
       (13 IN found)::INT AS cat_13, (14 IN found)::INT AS cat_14, (15 IN found)::INT AS cat_15,
       (16 IN found)::INT AS cat_16, (17 IN found)::INT AS cat_17,
       score, age_points, score + age_points AS score_with_age
FROM scored
