-- uses: duplicate_ids, ordered_segments
WITH other_units AS (
    SELECT u.*
    FROM ordered_segments u JOIN stays s USING (file_year, facility_id, stay_id)
    WHERE unit_order IS NOT NULL
      AND unit_order IS DISTINCT FROM try_cast(trim(left(main_unit, 2), ' ') AS INT)
), recorded (file_year, facility_id, stay_id, dx_type, filed) AS (
    SELECT file_year, facility_id, stay_id, 1, principal_dx FROM stays
    UNION ALL SELECT file_year, facility_id, stay_id, 2, related_dx FROM stays
    UNION ALL SELECT file_year, facility_id, stay_id, 3, principal_dx FROM other_units
    UNION ALL SELECT file_year, facility_id, stay_id, 4, related_dx FROM other_units
    UNION ALL SELECT file_year, facility_id, stay_id, 5, code FROM diagnoses
)
SELECT file_year, facility_id, stay_id, dx_type, trim(filed, ' ') AS code
FROM recorded
WHERE trim(filed, ' ') NOT IN ('', 'XXXX')
  AND NOT (dx_type = 1 AND trim(filed, ' ') = 'RSSABS')
  AND NOT (dx_type = 5 AND trim(filed, ' ') = 'xxxx')
  AND facility_id NOT IN (FROM duplicate_ids)
