-- uses: bed_occupancy_daily
WITH full_days AS (
    FROM bed_occupancy_daily WHERE beds > 0 AND patients >= beds
), openings AS (
    SELECT facility_id, unit_type, census_date AS first_date FROM full_days
    EXCEPT
    SELECT facility_id, unit_type, census_date + 1 FROM full_days
)
SELECT d.facility_id, d.unit_type, first_date, max(census_date) AS last_date,
       count(*)::INT AS day_count, max(occupancy) AS peak_occupancy,
       sum(patients - beds)::BIGINT AS excess_bed_days
FROM full_days d
ASOF JOIN openings o
  ON d.facility_id = o.facility_id AND d.unit_type = o.unit_type AND census_date >= first_date
GROUP BY ALL
