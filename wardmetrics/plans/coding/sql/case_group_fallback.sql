WITH newest AS (
    SELECT file_year, facility_id, stay_id,
           arg_max(ghm, ghm_version) AS ghm, max(ghm_version) AS ghm_version
    FROM regroupings
    WHERE ghm IS NOT NULL
    GROUP BY ALL
)
SELECT file_year, facility_id, stay_id, coalesce(n.ghm, s.ghm) AS ghm, ghm_version,
       coalesce(left(n.ghm, 5) <> left(s.ghm, 5), false) AS root_changed
FROM stays s LEFT JOIN newest n USING (file_year, facility_id, stay_id)
