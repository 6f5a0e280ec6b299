-- uses: ordered_segments
WITH numbered AS (
    SELECT file_year, facility_id, stay_id, unit_days,
           coalesce(left(unit_type, 3), 'unknown') AS unit,
           row_number() OVER (
               PARTITION BY file_year, facility_id, stay_id
               ORDER BY unit_order NULLS FIRST, unit_type NULLS FIRST, unit_days NULLS FIRST) AS n
    FROM ordered_segments
)
SELECT file_year, coalesce(a.unit, 'entry') AS from_type, coalesce(b.unit, 'exit') AS to_type,
       count(*) AS moves, avg(a.unit_days) AS mean_days
FROM numbered a
FULL JOIN (SELECT * REPLACE (n - 1 AS n) FROM numbered) b USING (file_year, facility_id, stay_id, n)
GROUP BY ALL
