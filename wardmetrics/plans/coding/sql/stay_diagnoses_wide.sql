SELECT file_year, facility_id, stay_id, len(codes)::INT AS code_count, codes,
       codes[1] AS d1, codes[2] AS d2, codes[3] AS d3, codes[4] AS d4, codes[5] AS d5,
       codes[6] AS d6, codes[7] AS d7, codes[8] AS d8, codes[9] AS d9, codes[10] AS d10,
       codes[11] AS d11, codes[12] AS d12, codes[13] AS d13, codes[14] AS d14, codes[15] AS d15,
       codes[16] AS d16, codes[17] AS d17, codes[18] AS d18, codes[19] AS d19, codes[20] AS d20
FROM (
    SELECT file_year, facility_id, stay_id, list_sort(list(DISTINCT trim(code, ' '))) AS codes
    FROM diagnoses
    WHERE trim(code, ' ') <> ''
    GROUP BY ALL
)
