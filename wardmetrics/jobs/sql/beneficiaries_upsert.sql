SELECT DISTINCT ON (person_id) * EXCLUDE (first_load),
       CASE WHEN bool_and(first_load) OVER person THEN 'unchanged'
            WHEN bool_or(first_load) OVER person THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT *, coalesce(updated_on < DATE '2018-01-01', true) AS first_load FROM beneficiaries)
WINDOW person AS (PARTITION BY person_id)
ORDER BY person_id, updated_on DESC NULLS LAST, patient_id DESC NULLS LAST,
         twin_rank DESC NULLS LAST, id_status DESC NULLS LAST, birth_year DESC NULLS LAST,
         birth_month DESC NULLS LAST, sex DESC NULLS LAST, death_date DESC NULLS LAST,
         department DESC NULLS LAST, commune DESC NULLS LAST, insurer DESC NULLS LAST
