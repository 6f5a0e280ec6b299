-- uses: study_population, person_conditions
WITH living AS (
    SELECT DISTINCT ON (person_id) person_id, department, sex
    FROM study_population
    WHERE NOT fictitious AND (death_date IS NULL OR death_date >= DATE '2017-01-01')
    ORDER BY person_id, department NULLS FIRST, sex NULLS FIRST
)
SELECT department, sex, category::INT AS category, count(*) AS persons,
       count(c.person_id) AS cases, count(c.person_id) / count(*) AS prevalence
FROM (SELECT *, unnest(range(1, 18)) AS category FROM living)
LEFT JOIN person_conditions c USING (person_id, category)
GROUP BY ALL
