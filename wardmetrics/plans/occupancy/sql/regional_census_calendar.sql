SELECT department, census_date, census_date - dayofweek(census_date)::INT AS week_start,
       count(stay_id) AS present,
       count(*) FILTER (admit_date = census_date) AS admissions,
       count(*) FILTER (discharge_date = census_date) AS discharges
FROM (
    SELECT unnest(['35', '29', '56', '22']) AS department, DATE '2018-01-01' + n::INT AS census_date
    FROM range(2191) days (n)
)
LEFT JOIN stay_links
  ON left(facility_id, 2) = department AND census_date BETWEEN admit_date AND discharge_date
GROUP BY department, census_date
