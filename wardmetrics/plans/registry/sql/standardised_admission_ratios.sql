-- uses: admission_strata
WITH areas AS (
    SELECT study_year, department, sum(admitted)::BIGINT AS admissions, sum(days * rate) AS expected
    FROM (
        SELECT *, sum(admitted) OVER nation / sum(days) OVER nation AS rate
        FROM admission_strata
        WINDOW nation AS (PARTITION BY study_year, sex, band))
    GROUP BY ALL
), measured AS (
    SELECT *, nullif(admissions, 0) AS n, admissions + 1 AS m, nullif(expected, 0) AS e,
           1.959963984540054::DOUBLE AS z, pow(admissions - e, 2) / e AS scatter
    FROM areas
), spread AS (
    SELECT study_year, greatest((sum(scatter) - count(scatter)) / sum(e), 0) AS excess
    FROM measured
    GROUP BY ALL
)
SELECT study_year, department, admissions, expected, admissions / e AS ratio,
       coalesce(n * pow(1 - 1 / (9 * n) - z / (3 * sqrt(n)), 3), 0) / e AS low,
       m * pow(1 - 1 / (9 * m) + z / (3 * sqrt(m)), 3) / e AS high,
       (1 + excess * admissions) / (1 + excess * expected) AS shrunk_ratio,
       CASE WHEN low > 1 THEN 'high' WHEN high < 1 THEN 'low' ELSE 'usual' END AS level
FROM measured JOIN spread USING (study_year)
