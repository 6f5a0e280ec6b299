WITH RECURSIVE links AS (
    SELECT DISTINCT a.person_id, b.person_id AS other
    FROM beneficiaries a JOIN beneficiaries b USING (patient_id, twin_rank)
    WHERE patient_id NOT IN ('xxxxxxxxxxxxxxxxx', 'BXXXXXXXXXXXXXXXX')
), reached AS (
    SELECT person_id, person_id AS other FROM beneficiaries
    UNION
    SELECT r.person_id, l.other FROM reached r JOIN links l ON l.person_id = r.other
)
SELECT person_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY person_id
