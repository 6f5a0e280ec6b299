SELECT person_id, category, treatment, care_date, pack,
       count(DISTINCT care_date) OVER (PARTITION BY person_id, treatment) AS date_count
FROM (
    SELECT *, CASE WHEN category = 5 THEN 'dementia' WHEN category = 6 THEN 'lung'
                   WHEN pack = 'GC' THEN 'diabetes_large' ELSE 'diabetes_other' END AS treatment
    FROM care_findings
    WHERE origin = 'ATC' AND category IN (5, 6, 10)
)
QUALIFY date_count >= CASE treatment WHEN 'diabetes_large' THEN 2 ELSE 3 END
