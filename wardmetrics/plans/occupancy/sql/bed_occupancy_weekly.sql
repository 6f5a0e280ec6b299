-- uses: bed_occupancy_daily
SELECT facility_id, unit_type, census_date - dayofweek(census_date)::INT AS week_start,
       avg(occupancy) AS occupancy
FROM bed_occupancy_daily
WHERE occupancy IS NOT NULL
GROUP BY ALL
HAVING count(*) = 7
