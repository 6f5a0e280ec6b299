-- uses: flagged_links
WITH happenings (person_id, event_date, kind_order, kind, detail) AS (
    SELECT person_id, admit_date, 1, 'stay', facility_id
    FROM flagged_links
    JOIN (SELECT DISTINCT person_id, patient_id FROM beneficiaries) USING (patient_id)
    WHERE usable
    UNION ALL SELECT person_id, start_date, 2, 'registration', code FROM long_term_conditions
    UNION ALL SELECT person_id, care_date, 3, 'finding', origin FROM care_findings
)
SELECT person_id, (row_number() OVER life)::INT AS seq, event_date, kind, detail,
       (event_date - lag(event_date) OVER life)::INT AS days_since
FROM happenings
WHERE event_date IS NOT NULL
WINDOW life AS (PARTITION BY person_id ORDER BY event_date, kind_order, detail NULLS FIRST)
