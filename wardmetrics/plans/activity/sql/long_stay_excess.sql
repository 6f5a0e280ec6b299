-- uses: duplicate_ids, stay_length_quantiles
SELECT file_year, facility_id, count(*) AS stay_count,
       count(*) FILTER (los_days > p90) AS long_stays, sum(los_days)::BIGINT AS nights,
       sum(greatest(los_days - p90, 0))::BIGINT AS excess_nights
FROM stays JOIN stay_length_quantiles ON root = left(ghm, 5)
WHERE los_days IS NOT NULL AND facility_id NOT IN (FROM duplicate_ids)
GROUP BY file_year, facility_id
