-- uses: study_population
SELECT * FROM study_population
