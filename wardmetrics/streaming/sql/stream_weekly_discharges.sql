SELECT facility_id, discharge_date - dayofweek(discharge_date)::INT AS week_start,
       count(*) AS discharges, count(*) FILTER (admit_date = discharge_date) AS same_day,
       sum(discharge_date - admit_date)::BIGINT AS nights
FROM stay_links
WHERE admit_date <= discharge_date
GROUP BY ALL
