-- uses: condition_lists
SELECT person_id, unnest(corrected) AS category
FROM condition_lists
WHERE with_claims AND study_year = 2017
