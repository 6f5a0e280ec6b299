-- uses: flagged_links, palliative_stays
SELECT n::INT AS study_year, s.file_year, s.facility_id, s.stay_id, patient_id, admit_date,
       discharge_date, entry_mode, exit_mode, los_days, discharge_year, discharge_month, sex, age,
       residence, r.ghm,
       coalesce(r.ghm IN ('23Z02Z', '23Z02T'), false) OR p.stay_id IS NOT NULL AS palliative
FROM stays s
JOIN flagged_links USING (file_year, facility_id, stay_id)
LEFT JOIN palliative_stays p USING (file_year, facility_id, stay_id)
JOIN range(2012, 2024) years (n)
  ON s.file_year = n OR (s.file_year = n + 1 AND discharge_month IN (1, 2))
LEFT JOIN regroupings r
  ON r.file_year = s.file_year AND r.facility_id = s.facility_id AND r.stay_id = s.stay_id
 AND r.ghm_version = CASE WHEN s.file_year < 2015 THEN ['11E', '11F', '11G'][n - 2011]
                          WHEN s.file_year = 2015 AND n = 2015 THEN '11G'
                          ELSE s.file_year::VARCHAR END
WHERE patient_id IS NOT NULL AND chained AND NOT copied AND stay_type IS DISTINCT FROM 'B'
  AND NOT regexp_matches(
      coalesce(r.ghm, ''), '^(14|15|27|28|90|11K02|17M0[56]|17K0[45689]|23M09|02C05|02C12)')
