-- uses: readmission_stays
SELECT *,
       palliative OR age IS NULL OR age < 18
           OR regexp_matches(coalesce(residence, ''), '^(9[9EGHJ]|..999)') AS barred
FROM readmission_stays
