-- uses: surgery_volume_tables, national_same_day_rates
SELECT file_year, reporting_id, act_code, v.total, v.same_day, rate AS national_rate,
       v.same_day / (v.total * rate) AS act_index
FROM surgery_volume_tables v JOIN national_same_day_rates USING (file_year, act_code)
WHERE grain = 'facility_act' AND v.same_day > 0
