-- uses: scored_population, id_crosswalk, surgical_stays, flagged_links
SELECT person_id, sex, department, score, birth_year,
       person_id IN (
           SELECT person_id
           FROM surgical_stays
           JOIN flagged_links USING (file_year, facility_id, stay_id)
           JOIN id_crosswalk USING (patient_id)
           WHERE usable AND year(admit_date) = 2017) AS operated
FROM scored_population
WHERE sex IS NOT NULL AND department IS NOT NULL
