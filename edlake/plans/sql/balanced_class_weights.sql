SELECT admitted, count(*) AS rows, (SELECT count(*) FROM training) / ((SELECT count(DISTINCT admitted) FROM training) * count(*)) AS weight FROM training GROUP BY admitted
