SELECT patient_id, count(*) AS stay_count, (sum(count(*)) OVER ())::BIGINT AS all_stays
FROM stay_links
WHERE patient_id IS NOT NULL
GROUP BY patient_id
QUALIFY 1000 * stay_count >= all_stays
