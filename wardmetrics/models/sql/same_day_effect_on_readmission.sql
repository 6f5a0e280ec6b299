-- uses: index_candidates, stay_categories
WITH main_acts AS (
    SELECT file_year, facility_id, stay_id,
           first(act_code ORDER BY times DESC, act_code) AS act_code
    FROM (SELECT *, count(*) AS times FROM stay_acts WHERE act_code IS NOT NULL GROUP BY ALL)
    GROUP BY file_year, facility_id, stay_id
), scores AS (
    SELECT file_year, facility_id, stay_id, sum(weight) AS score FROM stay_categories GROUP BY ALL
), strata AS (
    SELECT left(i.ghm, 2) AS major, count(*) AS n,
           count(*) FILTER (admit_date = discharge_date) AS n1, n - n1 AS n0,
           count(*) FILTER (readmitted AND admit_date = discharge_date) AS x1,
           count(*) FILTER (readmitted) - x1 AS x0
    FROM index_candidates i
    JOIN stays s USING (file_year, facility_id, stay_id)
    LEFT JOIN main_acts USING (file_year, facility_id, stay_id)
    LEFT JOIN scores USING (file_year, facility_id, stay_id)
    WHERE cohort = 'surgical' AND NOT legacy AND admit_date <= discharge_date
    GROUP BY major, coalesce(act_code, left(i.ghm, 5)), s.age // 20,
             CASE WHEN score > 2 THEN 2 WHEN score > 0 THEN 1 END
), pooled AS (
    SELECT major, sum(n1)::BIGINT AS same_day_stays, sum(n0)::BIGINT AS overnight_stays,
           coalesce(sum(n) FILTER (n1 > 0 AND n0 > 0), 0)::BIGINT AS matched_stays,
           sum(x1) / nullif(sum(n1), 0) - sum(x0) / nullif(sum(n0), 0) AS crude_difference,
           nullif(sum(n1 * n0 / n), 0) AS weight,
           sum((x1 * n0 - x0 * n1) / n) / weight AS risk_difference,
           sum((n1 * n1 * x0 - n0 * n0 * x1 + n1 * n0 * (n0 - n1) / 2) / n / n) AS p,
           sum((x1 * (n0 - x0) + x0 * (n1 - x1)) / n / 2) AS q,
           1.959964 * sqrt(greatest(risk_difference * p + q, 0)) / weight AS margin,
           sum(x1 * n0 / n) / nullif(sum(x0 * n1 / n), 0) AS risk_ratio
    FROM strata
    GROUP BY ROLLUP (major)
)
SELECT coalesce(major, 'all') AS major, same_day_stays, overnight_stays, matched_stays,
       crude_difference, risk_difference, risk_difference - margin AS difference_low,
       risk_difference + margin AS difference_high, risk_ratio
FROM pooled
WHERE same_day_stays IS NOT NULL
