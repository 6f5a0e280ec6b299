SELECT DISTINCT i.person_id, i.patient_id, i.twin_rank, r.id_status, r.birth_year, r.birth_month,
       r.sex, nullif(r.death_date, DATE '1600-01-01') AS death_date, r.department, r.commune,
       left(r.insurer, 3) AS scheme, r.id_status IS DISTINCT FROM '00' AS fictitious
FROM beneficiaries i
JOIN (FROM beneficiaries QUALIFY updated_on = max(updated_on) OVER (PARTITION BY person_id)) r
     USING (person_id)
