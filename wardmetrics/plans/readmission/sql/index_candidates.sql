-- uses: judged_stays, readmission_base
-- The index stays of both cohorts, under current and legacy rules, each with its readmission.
WITH histories AS (
    SELECT 'surgical' AS cohort, * FROM readmission_base WHERE NOT excluded
    UNION ALL BY NAME
    SELECT 'medical' AS cohort, *, false AS follow_up, row_number() OVER history AS seq,
           admit_date - lag(discharge_date) OVER history AS gap_prev,
           lead(admit_date) OVER history - discharge_date AS gap_next
    FROM judged_stays
    WHERE discharge_year = study_year AND NOT barred
    WINDOW history AS (
        PARTITION BY study_year, patient_id
        ORDER BY admit_date NULLS FIRST, discharge_date NULLS FIRST, exit_mode NULLS FIRST,
                 file_year, facility_id, stay_id)
), variants AS (
    SELECT *, unnest([false, true]) AS legacy,
           regexp_matches(coalesce(ghm, ''), '^(03K02|05K14|11K07|12K06|09Z02|14Z08|23Z03)')
               AS listed
    FROM histories
    WHERE entry_mode = '8'
), marked AS (
    SELECT *,
           NOT follow_up
           AND CASE cohort
               WHEN 'surgical' THEN strpos(coalesce(ghm, ''), 'C') > 1 OR (listed AND NOT legacy)
               ELSE NOT contains(coalesce(ghm, ''), 'C') AND (legacy OR NOT listed) END
           AND coalesce(exit_mode, '') NOT IN ('0', '6', '7', '9')
           AND (gap_next IS NULL OR gap_next > 0 OR (legacy AND cohort = 'medical'))
           AND (gap_prev IS NULL OR gap_prev > 30) AS candidate
    FROM variants
), followed AS (
    SELECT c.*, r.file_year AS next_file_year, r.facility_id AS next_facility_id,
           r.stay_id AS next_stay_id, r.admit_date AS next_admit_date,
           r.discharge_date AS next_discharge_date, r.ghm AS next_ghm,
           r.candidate AS next_candidate, (r.admit_date - c.discharge_date)::INT AS gap_days
    FROM marked c
    ASOF LEFT JOIN marked r
      ON c.cohort = r.cohort AND c.legacy = r.legacy AND c.study_year = r.study_year
     AND c.patient_id = r.patient_id AND c.seq < r.seq
)
SELECT *,
       coalesce(gap_days BETWEEN 1 AND 30 AND (cohort = 'surgical' OR NOT next_candidate), false)
           AS readmitted
FROM followed
WHERE candidate
