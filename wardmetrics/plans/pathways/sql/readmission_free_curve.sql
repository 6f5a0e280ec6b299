-- uses: dated_stays
WITH subjects AS (
    SELECT left(ghm, 2) AS major, least(365, DATE '2024-12-31' - discharge_date) AS followed,
           (SELECT min(o.admit_date) FROM dated_stays o
            WHERE o.patient_id = s.patient_id AND o.admit_date > s.discharge_date)
           - discharge_date AS away
    FROM dated_stays s JOIN stays USING (file_year, facility_id, stay_id)
    WHERE discharge_date < DATE '2024-12-31' AND exit_mode = '8' AND ghm IS NOT NULL
), exits AS (
    SELECT major, CASE WHEN away <= followed THEN away ELSE followed END::INT AS days_out,
           count(*) AS leaving, count(*) FILTER (away <= followed) AS returned
    FROM subjects
    GROUP BY 1, 2
), steps AS (
    SELECT major, days_out,
           (SELECT sum(leaving) FROM exits o
            WHERE o.major = e.major AND o.days_out >= e.days_out)::BIGINT AS at_risk,
           returned
    FROM exits e
    WHERE returned > 0
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY major ORDER BY days_out) AS survival
FROM steps
