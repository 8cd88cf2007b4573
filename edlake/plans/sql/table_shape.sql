SELECT 'encounter_intake' AS table_name, (SELECT count(*) FROM encounter_intake) AS row_count, 13 AS column_count UNION ALL SELECT 'silver_encounters', (SELECT count(*) FROM silver), 19 UNION ALL SELECT 'fact_encounter', (SELECT count(*) FROM fact), 13
