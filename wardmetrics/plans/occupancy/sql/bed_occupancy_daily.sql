-- uses: unit_intervals
WITH census AS (
    SELECT facility_id, unit_type, census_date, count(DISTINCT (file_year, stay_id)) AS patients
    FROM (SELECT DATE '2018-01-01' + n::INT AS census_date FROM range(2191) days (n))
    JOIN unit_intervals ON census_date BETWEEN start_date AND end_date
    WHERE file_year - year(census_date) IN (0, 1)
    GROUP BY ALL
)
SELECT c.*, sum(bed_count)::BIGINT AS beds, patients / nullif(sum(bed_count), 0) AS occupancy
FROM census c
LEFT JOIN unit_beds b
  ON b.file_year = year(census_date) AND b.facility_id = c.facility_id AND b.unit_type = c.unit_type
GROUP BY c.facility_id, c.unit_type, census_date, patients
