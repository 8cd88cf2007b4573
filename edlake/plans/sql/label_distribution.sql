SELECT admitted, count(*) AS rows FROM silver WHERE admitted IS NOT NULL GROUP BY admitted ORDER BY admitted
