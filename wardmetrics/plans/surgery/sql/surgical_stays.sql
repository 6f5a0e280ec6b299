-- uses: surgical_passages
SELECT * EXCLUDE (place) FROM surgical_passages WHERE place = 1
