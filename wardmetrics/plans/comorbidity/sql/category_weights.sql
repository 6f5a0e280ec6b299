SELECT category::INT AS category,
       CASE WHEN category <= 10 THEN 1 WHEN category <= 14 THEN 2 WHEN category = 15 THEN 3
            WHEN category = 16 THEN 6 ELSE 4 END AS weight
FROM range(1, 18) categories (category)
