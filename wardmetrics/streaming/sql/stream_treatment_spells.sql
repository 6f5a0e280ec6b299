WITH dates AS (
    SELECT DISTINCT person_id, category, care_date
    FROM care_findings
    WHERE origin = 'ATC' AND category IS NOT NULL AND care_date IS NOT NULL
), openings AS (
    SELECT person_id, category, care_date AS first_date
    FROM dates d
    WHERE NOT EXISTS (
        FROM dates o
        WHERE o.person_id = d.person_id AND o.category = d.category
          AND d.care_date - o.care_date BETWEEN 1 AND 90)
)
SELECT d.person_id, d.category, first_date, max(care_date) AS last_date, count(*) AS date_count
FROM dates d
ASOF JOIN openings o
  ON d.person_id = o.person_id AND d.category = o.category AND care_date >= first_date
GROUP BY ALL
