-- uses: condition_lists
WITH sets AS (
    FROM condition_lists WHERE with_claims AND study_year = 2017
)
SELECT person_id, 10 AS category, 'delete' AS action, 'complication' AS reason
FROM sets WHERE complicated
UNION ALL
SELECT person_id, 13, 'insert', 'complication' FROM sets WHERE complicated AND NOT 13 IN found
UNION ALL
SELECT person_id, 10, 'delete', 'hierarchy'
FROM sets WHERE NOT complicated AND list_has_all(found, [10, 13])
UNION ALL
SELECT person_id, 14, 'delete', 'hierarchy' FROM sets WHERE list_has_all(found, [14, 16])
UNION ALL
SELECT person_id, 9, 'delete', 'hierarchy' FROM sets WHERE list_has_all(found, [9, 15])
