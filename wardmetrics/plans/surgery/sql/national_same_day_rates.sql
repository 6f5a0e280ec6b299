-- uses: surgery_volume_tables
SELECT file_year, act_code, total, same_day, same_day / total AS rate,
       5 * same_day < total AS low_rate, total > 10 AS numerous,
       5 * same_day < total AND total > 10 AS innovative
FROM surgery_volume_tables
WHERE grain = 'act' AND same_day > 0
