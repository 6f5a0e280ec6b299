-- uses: ordered_segments
SELECT file_year, facility_id, stay_id, seq, left(unit_type, 3) AS unit_type, start_date,
       CASE WHEN start_date IS NULL THEN NULL
            WHEN unit_days IS NULL THEN discharge_date
            ELSE start_date + unit_days END AS end_date
FROM (
    SELECT *, (row_number() OVER earlier)::INT AS seq,
           CASE WHEN count(*) OVER earlier = count(unit_days) OVER earlier
                THEN admit_date + coalesce(sum(unit_days) OVER earlier, 0)::INT END AS start_date
    FROM stay_links LEFT JOIN ordered_segments USING (file_year, facility_id, stay_id)
    WINDOW earlier AS (
        PARTITION BY file_year, facility_id, stay_id
        ORDER BY unit_order NULLS FIRST, unit_type NULLS FIRST, unit_days NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
