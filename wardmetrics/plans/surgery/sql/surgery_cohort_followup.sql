-- uses: flagged_links, surgical_stays, stay_categories
WITH valid_stays AS (
    SELECT *, left(ghm, 5) AS root
    FROM stays JOIN flagged_links USING (file_year, facility_id, stay_id)
    WHERE usable AND valid AND NOT copied AND admit_date <= discharge_date
), operations AS (
    FROM valid_stays SEMI JOIN surgical_stays USING (file_year, facility_id, stay_id)
), firsts AS (
    SELECT DISTINCT ON (root, patient_id) *
    FROM operations
    ORDER BY root, patient_id, admit_date, discharge_date, file_year, facility_id, stay_id
), days_inside AS (
    SELECT DISTINCT patient_id,
           unnest(generate_series(admit_date, discharge_date, INTERVAL 1 DAY))::DATE AS day
    FROM valid_stays
)
SELECT root, patient_id, file_year, facility_id, stay_id, admit_date, discharge_date, age, ghm,
       birth_rank,
       (SELECT coalesce(sum(weight), 0)::INT FROM stay_categories c
        WHERE c.file_year = f.file_year AND c.facility_id = f.facility_id
          AND c.stay_id = f.stay_id) AS score,
       discharge_date + 365 <= DATE '2024-12-31' AS complete,
       (SELECT count(*) FROM valid_stays v
        WHERE v.patient_id = f.patient_id
          AND v.admit_date - f.discharge_date BETWEEN 1 AND 365) AS later_stays,
       (SELECT count(*)::INT FROM days_inside d
        WHERE d.patient_id = f.patient_id
          AND d.day - f.discharge_date BETWEEN 1 AND 365) AS hospital_days,
       (SELECT min(o.admit_date - f.discharge_date)::INT FROM operations o
        WHERE o.patient_id = f.patient_id AND o.root = f.root
          AND o.admit_date - f.discharge_date BETWEEN 1 AND 365) AS reoperation_day
FROM firsts f
