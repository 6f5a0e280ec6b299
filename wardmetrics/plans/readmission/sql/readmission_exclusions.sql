-- uses: judged_stays
SELECT study_year, patient_id, count(*) AS year_stays,
       count(*) FILTER (s.palliative) AS palliative,
       count(*) FILTER (coalesce(age, 0) < 18) AS under_age,
       count(*) FILTER (left(residence, 2) IN ('99', '9E', '9G', '9H', '9J')) AS lives_outside,
       count(*) FILTER (residence[3:5] = '999') AS imprecise_home
FROM judged_stays s
WHERE discharge_year = study_year
GROUP BY study_year, patient_id
HAVING bool_or(barred)
