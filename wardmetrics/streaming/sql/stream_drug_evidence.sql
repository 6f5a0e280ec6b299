SELECT person_id, category, min(care_date) AS qualified_on
FROM (
    SELECT *, category = 10 AND pack IS NOT DISTINCT FROM 'GC' AS large
    FROM care_findings
    WHERE origin = 'ATC' AND category IN (5, 6, 10) AND care_date IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY person_id, category, large ORDER BY care_date)
            = CASE WHEN large THEN 2 ELSE 3 END
)
GROUP BY ALL
