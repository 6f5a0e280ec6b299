-- uses: flagged_links, id_crosswalk, study_population, surgical_stays
SELECT file_year, facility_id, count(*) AS discharges,
       count(*) FILTER (death_date <= discharge_date + 30) AS deaths, deaths / discharges AS rate
FROM surgical_stays
JOIN stays USING (file_year, facility_id, stay_id)
JOIN flagged_links USING (file_year, facility_id, stay_id)
JOIN (FROM id_crosswalk QUALIFY count(*) OVER (PARTITION BY patient_id) = 1) USING (patient_id)
JOIN (SELECT person_id, min(death_date) AS death_date FROM study_population GROUP BY person_id)
     USING (person_id)
WHERE usable AND NOT copied AND exit_mode IS DISTINCT FROM '9' AND discharge_date IS NOT NULL
  AND (death_date IS NULL OR death_date >= discharge_date)
GROUP BY file_year, facility_id
