-- uses: diagnoses_long
SELECT DISTINCT file_year, facility_id, stay_id
FROM diagnoses_long SEMI JOIN stays USING (file_year, facility_id, stay_id)
WHERE dx_type >= 3 AND code ILIKE 'Z515%'
