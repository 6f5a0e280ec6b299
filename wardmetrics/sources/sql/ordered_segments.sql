SELECT *, CASE WHEN file_year <= 2019 THEN um_order ELSE rum_order END AS unit_order
FROM unit_segments
