-- uses: diagnoses_long, flagged_links, id_crosswalk
WITH periods AS (
    SELECT n::INT AS study_year, make_date(n - 1, 1, 1) AS opens, make_date(n, 1, 1) AS closes
    FROM range(2013, 2025) years (n)
), records AS (
    SELECT study_year, person_id, 'ALD' AS origin, trim(code, ' ') AS code, start_date,
           nullif(end_date, DATE '1600-01-01') AS end_date
    FROM long_term_conditions r
    JOIN periods ON (start_date IS NULL OR start_date < closes)
                AND (r.end_date IS NULL OR r.end_date = DATE '1600-01-01' OR r.end_date >= opens)
    WHERE person_id IN (SELECT person_id FROM id_crosswalk)
    UNION ALL
    SELECT study_year, person_id, 'PMSI', code, admit_date, discharge_date
    FROM diagnoses_long
    JOIN (FROM flagged_links WHERE usable) USING (file_year, facility_id, stay_id)
    JOIN id_crosswalk USING (patient_id)
    JOIN periods ON file_year BETWEEN study_year - 1 AND study_year
    WHERE admit_date BETWEEN opens AND closes OR discharge_date BETWEEN opens AND closes
       OR (coalesce(admit_date < opens, true) AND discharge_date > closes)
), matches AS (
    SELECT DISTINCT r.code, category
    FROM (SELECT DISTINCT code FROM records) r JOIN code_lists e ON starts_with(r.code, e.code)
    WHERE list_name = 'person_comorbidity' AND category BETWEEN 1 AND 17
)
SELECT study_year, person_id, category, origin, code, start_date, end_date
FROM records JOIN matches USING (code)
