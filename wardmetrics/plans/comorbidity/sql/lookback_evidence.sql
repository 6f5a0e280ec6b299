-- uses: yearly_evidence
SELECT * EXCLUDE (study_year) FROM yearly_evidence WHERE study_year = 2017
