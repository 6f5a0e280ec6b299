-- uses: beneficiaries_upsert, care_episodes, id_crosswalk
-- Counted day by day.
WITH homes AS (
    SELECT person_id, updated_on, min(department) AS department,
           lead(updated_on) OVER (PARTITION BY person_id ORDER BY updated_on) AS replaced_on
    FROM beneficiaries
    WHERE department IS NOT NULL AND updated_on IS NOT NULL
    GROUP BY person_id, updated_on
), spells AS (
    SELECT person_id, h.department, sex, birth_year,
           greatest(h.updated_on, DATE '2013-01-01') AS first_day,
           least(replaced_on - 1, nullif(death_date, DATE '1600-01-01'), DATE '2024-12-31')
               AS last_day
    FROM homes h JOIN beneficiaries_upsert USING (person_id)
    WHERE id_status = '00'
), events AS (
    SELECT department, sex, birth_year, false AS admission,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM spells
    UNION ALL
    (SELECT DISTINCT ON (patient_id, start_date) department, sex, birth_year, true, start_date
     FROM care_episodes JOIN id_crosswalk USING (patient_id) JOIN spells USING (person_id)
     WHERE start_date BETWEEN first_day AND last_day
     ORDER BY patient_id, start_date, person_id)
)
SELECT year(day)::INT AS study_year, department, sex, floor((year(day) - birth_year) / 10) AS band,
       count(*) FILTER (NOT admission) AS days, count(*) FILTER (admission) AS admitted
FROM events
GROUP BY ALL
