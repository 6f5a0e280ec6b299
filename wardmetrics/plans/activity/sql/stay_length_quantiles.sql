-- uses: duplicate_ids
SELECT left(ghm, 5) AS root, count(*) AS stay_count, quantile_disc(los_days, 0.5) AS p50,
       quantile_disc(los_days, 0.9) AS p90, quantile_disc(los_days, 0.99) AS p99,
       max(los_days) AS longest
FROM stays
WHERE ghm IS NOT NULL AND los_days IS NOT NULL AND facility_id NOT IN (FROM duplicate_ids)
GROUP BY ALL
