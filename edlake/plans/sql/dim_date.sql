SELECT DISTINCT event_date AS date_id, CAST(year(event_date) AS BIGINT) AS year, CAST(month(event_date) AS BIGINT) AS month, CAST(day(event_date) AS BIGINT) AS day, CAST(dayofweek(event_date) AS BIGINT) AS day_of_week FROM silver WHERE event_date IS NOT NULL
