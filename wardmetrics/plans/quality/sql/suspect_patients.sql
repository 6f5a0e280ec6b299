-- uses: flagged_links
SELECT patient_id
FROM stays JOIN flagged_links USING (file_year, facility_id, stay_id)
WHERE usable
GROUP BY patient_id
HAVING list_has_all(list(sex), ['1', '2'])
    OR max(year(admit_date) - age) - min(year(admit_date) - age) > 2
