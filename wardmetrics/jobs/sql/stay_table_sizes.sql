SELECT table_name, file_year, count(*) AS row_count
FROM (
    SELECT 'stays' AS table_name, file_year, facility_id, stay_id FROM stays
    UNION ALL SELECT 'stay_links', file_year, facility_id, stay_id FROM stay_links
    UNION ALL SELECT 'unit_segments', file_year, facility_id, stay_id FROM unit_segments
    UNION ALL SELECT 'diagnoses', file_year, facility_id, stay_id FROM diagnoses
    UNION ALL SELECT 'stay_acts', file_year, facility_id, stay_id FROM stay_acts
    UNION ALL SELECT 'regroupings', file_year, facility_id, stay_id FROM regroupings
)
GROUP BY table_name, file_year
