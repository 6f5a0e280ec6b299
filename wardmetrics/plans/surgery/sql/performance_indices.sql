-- uses: counted_volumes
WITH measures AS (
    SELECT legacy, file_year, a.reporting_id,
           f.total * CASE WHEN legacy THEN count(*) ELSE 1 END AS surgical_stays,
           f.same_day * CASE WHEN legacy THEN count(*) ELSE 1 END AS same_day_stays,
           sum(a.same_day / (a.total * (n.same_day / n.total)) * a.same_day / f.total)
               AS organisation_index,
           coalesce(sum(a.same_day) FILTER (5 * n.same_day < n.total AND n.total > 10), 0)::BIGINT
               AS innovative_volume
    FROM (FROM counted_volumes WHERE grain = 'facility_act' AND same_day > 0) a
    JOIN (SELECT * EXCLUDE (reporting_id) FROM counted_volumes WHERE grain = 'act') n
         USING (legacy, file_year, act_code)
    JOIN (SELECT * EXCLUDE (act_code) FROM counted_volumes WHERE grain = 'facility') f
         USING (legacy, file_year, reporting_id)
    GROUP BY legacy, file_year, a.reporting_id, f.total, f.same_day
), mean_ranks AS (
    -- A row's mean rank is half of n + 1, plus half a place for each row below it less each above.
    SELECT m.*, count(*) + 1 AS places,
           sum(sign(m.same_day_stays - o.same_day_stays)) AS volume_lead,
           sum(sign(round(m.organisation_index, 9) - round(o.organisation_index, 9)))
               AS organisation_lead,
           sum(sign(o.innovative_volume - m.innovative_volume)) AS innovation_lead
    FROM measures m JOIN measures o USING (legacy, file_year)
    GROUP BY ALL
)
SELECT * EXCLUDE (places, volume_lead, organisation_lead, innovation_lead),
       (50 * (places + volume_lead) // places)::INT AS volume_bucket,
       (50 * (places + organisation_lead) // places)::INT AS organisation_bucket,
       (50 * (places + innovation_lead) // places)::INT AS innovation_bucket,
       (0.5 * volume_bucket + 0.3 * organisation_bucket + 0.2 * innovation_bucket)::DOUBLE
           AS performance_index
FROM mean_ranks
