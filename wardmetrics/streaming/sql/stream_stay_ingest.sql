-- uses: flagged_links
SELECT file_year,
       CASE WHEN admit_date IS NULL OR discharge_date IS NULL THEN 'undated'
            WHEN discharge_date < admit_date THEN 'reversed'
            WHEN NOT usable OR NOT chained THEN 'unlinked'
            ELSE 'accepted' END AS status,
       count(*) AS stay_count,
       count(*) FILTER (received_at::DATE - discharge_date > 60) AS late_count,
       max(received_at)::DATE AS last_received
FROM flagged_links
GROUP BY ALL
