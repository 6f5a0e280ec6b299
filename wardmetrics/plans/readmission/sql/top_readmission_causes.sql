-- uses: readmission_pairs, readmission_stays
WITH causes AS (
    SELECT left(i.ghm, 2) AS major,
           CASE WHEN upper(trim(s.principal_dx, ' ')) NOT IN ('', 'XXXX', 'RSSABS')
                THEN left(upper(trim(s.principal_dx, ' ')), 3) ELSE 'unknown' END AS cause,
           count(*) AS pairs
    FROM readmission_pairs p
    JOIN readmission_stays i USING (study_year, file_year, facility_id, stay_id)
    JOIN stays s ON s.file_year = next_file_year AND s.facility_id = next_facility_id
                AND s.stay_id = next_stay_id
    GROUP BY ALL
)
SELECT major, (row_number() OVER (PARTITION BY major ORDER BY pairs DESC, cause))::INT AS place,
       cause, pairs, pairs / sum(pairs) OVER (PARTITION BY major) AS share
FROM causes
QUALIFY place <= 10
