-- uses: person_comorbidity_score, beneficiaries_upsert
SELECT person_id, sex, department, score, birth_year,
       nullif(death_date, DATE '1600-01-01') AS died_on
FROM person_comorbidity_score JOIN beneficiaries_upsert USING (person_id)
WHERE id_status = '00' AND birth_year < 2017 AND coalesce(died_on >= DATE '2017-01-01', true)
