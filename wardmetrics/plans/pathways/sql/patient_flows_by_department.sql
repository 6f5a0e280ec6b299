-- uses: flagged_links
SELECT file_year, coalesce(department, 'unknown') AS home_department,
       left(facility_id, 2) AS care_department, count(*) AS stay_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_year, home_department) AS share
FROM (
    SELECT DISTINCT ON (file_year, facility_id, stay_id) file_year, facility_id, department
    FROM (FROM flagged_links WHERE usable AND NOT copied AND admit_date IS NOT NULL) s
    LEFT JOIN (FROM beneficiaries WHERE department IS NOT NULL) b
      ON b.patient_id = s.patient_id AND updated_on <= admit_date
    ORDER BY file_year, facility_id, stay_id, updated_on DESC, department
)
GROUP BY file_year, home_department, care_department
