-- uses: counted_volumes
SELECT * EXCLUDE (legacy) FROM counted_volumes WHERE NOT legacy
