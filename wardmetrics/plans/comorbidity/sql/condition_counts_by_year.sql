-- uses: condition_lists
WITH pairs AS (
    SELECT study_year, person_id, unnest(corrected) AS category
    FROM condition_lists
    WHERE NOT with_claims
)
SELECT p.study_year, p.category, count(*) AS persons,
       CASE WHEN p.study_year > 2013 THEN count(*) - count(b.person_id) END AS new_persons
FROM pairs p
LEFT JOIN pairs b
  ON b.study_year = p.study_year - 1 AND b.person_id = p.person_id AND b.category = p.category
GROUP BY p.study_year, p.category
