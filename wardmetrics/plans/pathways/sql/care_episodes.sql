-- uses: dated_stays
WITH openings AS (
    SELECT DISTINCT patient_id, admit_date AS start_date
    FROM dated_stays s
    WHERE NOT EXISTS (
        FROM dated_stays o
        WHERE o.patient_id = s.patient_id AND o.admit_date < s.admit_date
          AND o.discharge_date >= s.admit_date)
), episodes AS (
    SELECT s.patient_id, start_date, max(discharge_date) AS end_date, count(*) AS stay_count,
           count(DISTINCT facility_id) AS facility_count
    FROM dated_stays s
    ASOF JOIN openings o ON s.patient_id = o.patient_id AND admit_date >= start_date
    GROUP BY ALL
)
SELECT *,
       (start_date - lag(end_date) OVER (PARTITION BY patient_id ORDER BY start_date))::INT
           AS gap_days
FROM episodes
