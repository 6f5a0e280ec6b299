-- uses: admission_strata
SELECT study_year, department, sum(days)::DOUBLE / 365.25 AS person_years,
       sum(admitted)::BIGINT AS admissions,
       1000 * sum(admitted) / (sum(days)::DOUBLE / 365.25) AS crude_rate,
       sum(weight * 1000 * admitted / (days::DOUBLE / 365.25)) / sum(weight) AS standardised_rate
FROM (SELECT *, sum(days) OVER (PARTITION BY sex, band) AS weight FROM admission_strata)
GROUP BY ALL
