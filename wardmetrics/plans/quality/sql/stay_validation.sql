-- uses: ordered_segments
WITH linked AS (
    FROM stays JOIN stay_links USING (file_year, facility_id, stay_id)
), mentioned AS (
    SELECT file_year, facility_id, stay_id FROM stay_links
    UNION SELECT file_year, facility_id, stay_id FROM unit_segments
    UNION SELECT file_year, facility_id, stay_id FROM diagnoses
    UNION SELECT file_year, facility_id, stay_id FROM stay_acts
)
SELECT file_year, facility_id, stay_id, 'no_stay' AS check_name
FROM mentioned ANTI JOIN stays USING (file_year, facility_id, stay_id)
UNION SELECT file_year, facility_id, stay_id, 'no_link'
FROM stays ANTI JOIN stay_links USING (file_year, facility_id, stay_id)
UNION SELECT file_year, facility_id, stay_id, 'no_unit'
FROM stays ANTI JOIN unit_segments USING (file_year, facility_id, stay_id)
UNION SELECT file_year, facility_id, stay_id, 'unknown_facility'
FROM stays ANTI JOIN facilities USING (file_year, facility_id)
UNION SELECT file_year, facility_id, stay_id, 'missing_date'
FROM linked WHERE admit_date IS NULL OR discharge_date IS NULL
UNION SELECT file_year, facility_id, stay_id, 'reversed_dates'
FROM linked WHERE discharge_date < admit_date
UNION SELECT file_year, facility_id, stay_id, 'date_text'
FROM linked
WHERE admit_text <> strftime(admit_date, '%d%m%Y')
   OR discharge_text <> strftime(discharge_date, '%d%m%Y')
UNION SELECT file_year, facility_id, stay_id, 'stay_length'
FROM linked WHERE los_days <> discharge_date - admit_date
UNION SELECT file_year, facility_id, stay_id, 'unit_days'
FROM linked JOIN unit_segments USING (file_year, facility_id, stay_id)
GROUP BY file_year, facility_id, stay_id, admit_date, discharge_date
HAVING bool_and(unit_days IS NOT NULL) AND sum(unit_days) <> discharge_date - admit_date
UNION SELECT file_year, facility_id, stay_id, 'unit_order'
FROM ordered_segments SEMI JOIN stays USING (file_year, facility_id, stay_id)
GROUP BY file_year, facility_id, stay_id, unit_order
HAVING unit_order IS NULL OR count(*) > 1
UNION SELECT file_year, facility_id, stay_id, 'late_file'
FROM stays WHERE discharge_year <> file_year
