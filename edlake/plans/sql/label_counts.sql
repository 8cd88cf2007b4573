SELECT admitted, count(*) AS rows FROM silver GROUP BY admitted ORDER BY rows DESC, admitted NULLS LAST
