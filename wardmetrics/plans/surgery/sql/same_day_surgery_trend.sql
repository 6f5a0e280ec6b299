-- uses: duplicate_ids, surgical_stays
WITH sectored AS (
    FROM surgical_stays JOIN facilities USING (file_year, facility_id)
    WHERE facility_id NOT IN (FROM duplicate_ids)
), shares AS (
    SELECT file_year, facility_id, sector, count(*) AS total, avg(same_day::INT) AS share
    FROM sectored
    GROUP BY ALL
)
SELECT *,
       (SELECT share FROM shares p
        WHERE p.facility_id = s.facility_id AND p.file_year = s.file_year - 1) AS previous_share,
       (SELECT avg(same_day::INT) FROM sectored o
        WHERE o.file_year = s.file_year AND o.sector IS NOT DISTINCT FROM s.sector) AS sector_share
FROM shares s
