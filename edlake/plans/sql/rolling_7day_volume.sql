SELECT event_date, encounters, rolling_encounters, rolling_admission_rate
FROM (
    SELECT d.event_date, d.encounters,
           (SELECT count(*) FROM fact f WHERE f.date_id BETWEEN d.event_date - INTERVAL 6 DAY AND d.event_date) AS rolling_encounters,
           (SELECT avg(admitted) FROM fact f WHERE f.date_id BETWEEN d.event_date - INTERVAL 6 DAY AND d.event_date) AS rolling_admission_rate
    FROM (SELECT date_id AS event_date, count(*) AS encounters FROM fact WHERE date_id IS NOT NULL GROUP BY date_id) d
)
