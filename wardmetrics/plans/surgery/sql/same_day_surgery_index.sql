-- uses: performance_indices
SELECT * EXCLUDE (legacy) FROM performance_indices WHERE NOT legacy
