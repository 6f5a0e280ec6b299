-- uses: yearly_evidence, drug_evidence
-- Each person's categories before and after correction, per year, with and without claims.
WITH pairs AS (
    SELECT unnest([false, true]) AS with_claims, study_year, person_id, category
    FROM yearly_evidence
    UNION SELECT true, 2017, person_id, category FROM drug_evidence
    UNION SELECT true, 2017, person_id, category FROM care_findings
          WHERE origin IN ('CCAM', 'GHM') AND category BETWEEN 1 AND 17
), upgrades AS (
    SELECT *, 10 IN found AND list_has_any(found, [1, 4, 12]) AS complicated,
           CASE WHEN complicated THEN list_distinct(list_append(found, 13))
                ELSE found END AS upgraded
    FROM (SELECT * EXCLUDE (category), list(category) AS found FROM pairs GROUP BY ALL)
)
SELECT *, [c FOR c IN upgraded IF NOT ((c = 10 AND 13 IN upgraded) OR (c = 14 AND 16 IN upgraded)
                                       OR (c = 9 AND 15 IN upgraded))] AS corrected
FROM upgrades
