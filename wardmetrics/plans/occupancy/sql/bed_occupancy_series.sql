-- uses: bed_occupancy_weekly
SELECT unit_type, week_start, avg(occupancy) AS occupancy, count(*) AS facility_count
FROM bed_occupancy_weekly
WHERE unit_type IN ('01A', '02B', '03A')
GROUP BY ALL
