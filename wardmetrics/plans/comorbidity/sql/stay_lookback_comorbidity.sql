-- uses: dated_stays, stay_categories
SELECT s.file_year, s.facility_id, s.stay_id, s.patient_id,
       count(DISTINCT p.seq) AS prior_stays,
       coalesce(list_sum([c.weight FOR c IN list(DISTINCT {'id': category, 'weight': weight})]),
                0)::INT AS prior_score
FROM dated_stays s
LEFT JOIN (FROM dated_stays LEFT JOIN stay_categories USING (file_year, facility_id, stay_id)) p
  ON p.patient_id = s.patient_id AND s.admit_date - p.discharge_date BETWEEN 1 AND 365
GROUP BY s.file_year, s.facility_id, s.stay_id, s.patient_id
