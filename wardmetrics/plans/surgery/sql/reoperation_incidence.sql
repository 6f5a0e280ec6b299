-- uses: id_crosswalk, study_population, surgery_cohort_followup
WITH subjects AS (
    SELECT root, reoperation_day, death_date - discharge_date AS death_day,
           least(reoperation_day, death_day, 365, DATE '2024-12-31' - discharge_date)::INT AS day,
           CASE day WHEN reoperation_day THEN 'reoperation' WHEN death_day THEN 'death' END AS cause
    FROM surgery_cohort_followup
    JOIN (FROM id_crosswalk QUALIFY count(*) OVER (PARTITION BY patient_id) = 1) USING (patient_id)
    JOIN (SELECT person_id, min(death_date) AS death_date FROM study_population GROUP BY person_id)
         USING (person_id)
), steps AS (
    SELECT root, day,
           (SELECT count(*) FROM subjects o WHERE o.root = s.root AND o.day >= s.day) AS at_risk,
           count(*) FILTER (cause = 'reoperation') AS reoperations,
           count(*) FILTER (cause = 'death') AS deaths
    FROM subjects s
    WHERE day > 0 AND cause IS NOT NULL
    GROUP BY root, day
), weighted AS (
    SELECT *, (SELECT coalesce(product(1 - (o.reoperations + o.deaths) / o.at_risk), 1)
               FROM steps o WHERE o.root = s.root AND o.day < s.day) / at_risk AS weight
    FROM steps s
)
SELECT root, day, at_risk, reoperations, deaths,
       sum(weight * reoperations) OVER so_far AS reoperation_risk,
       sum(weight * deaths) OVER so_far AS death_risk
FROM weighted
WINDOW so_far AS (PARTITION BY root ORDER BY day)
