-- uses: duplicate_ids, readmission_rates, bed_occupancy_weekly, same_day_surgery_index
SELECT file_year, facility_id, facility_name,
       (SELECT count(*) FROM stays s
        WHERE s.file_year = f.file_year AND s.facility_id = f.facility_id) AS stay_count,
       (SELECT rate FROM readmission_rates r
        WHERE cohort = 'surgical' AND study_year = f.file_year AND r.facility_id = f.facility_id)
           AS readmission_rate,
       (SELECT avg(occupancy) FROM bed_occupancy_weekly w
        WHERE year(week_start) = f.file_year AND w.facility_id = f.facility_id) AS mean_occupancy,
       (SELECT i.performance_index FROM same_day_surgery_index i
        WHERE i.file_year = f.file_year AND reporting_id = f.facility_id) AS performance_index
FROM facilities f
WHERE file_year BETWEEN 2018 AND 2023 AND facility_id NOT IN (FROM duplicate_ids)
