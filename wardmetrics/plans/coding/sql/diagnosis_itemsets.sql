-- uses: duplicate_ids
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY file_year, facility_id, stay_id) AS basket,
           upper(trim(code, ' ')) AS item
    FROM diagnoses
    WHERE upper(trim(code, ' ')) NOT IN ('', 'XXXX', 'RSSABS')
      AND facility_id NOT IN (FROM duplicate_ids)
), baskets AS (
    SELECT count(DISTINCT basket) FROM items
), grown AS (
    SELECT basket, item, item AS codes, 1 AS set_size
    FROM items
    QUALIFY count(*) OVER (PARTITION BY item) >= greatest(10, (FROM baskets) / 500)
    UNION ALL
    SELECT g.basket, i.item, g.codes || ',' || i.item, g.set_size + 1
    FROM grown g JOIN items i ON i.basket = g.basket AND i.item > g.item
    QUALIFY count(*) OVER (PARTITION BY g.codes, i.item) >= greatest(10, (FROM baskets) / 500)
)
SELECT codes, set_size, count(*) AS stay_count, count(*) / (FROM baskets) AS support
FROM grown
WHERE set_size >= 2
GROUP BY codes, set_size
