-- uses: duplicate_ids, ordered_segments
-- Every eligible passage of a surgical stay; the one with place 1 stands for the stay.
SELECT file_year, facility_id, stay_id, ghm, site_id,
       CASE WHEN facility_id IN (FROM duplicate_ids) AND site_id IS NOT NULL
            THEN site_id ELSE facility_id END AS reporting_id,
       coalesce(admit_date = discharge_date, false) AS same_day,
       row_number() OVER (PARTITION BY file_year, facility_id, stay_id
                          ORDER BY unit_order NULLS FIRST, site_id NULLS FIRST) AS place
FROM stays
JOIN stay_links USING (file_year, facility_id, stay_id)
JOIN ordered_segments USING (file_year, facility_id, stay_id)
JOIN facilities USING (file_year, facility_id)
WHERE file_year BETWEEN 2013 AND 2024
  AND regexp_matches(ghm, 'C|03K02|05K14|11K07|12K06|09Z02|14Z08|23Z03')
  AND (site_id IS NULL OR site_id NOT IN (FROM duplicate_ids))
