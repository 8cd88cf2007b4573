SELECT event_dayofweek, event_hour, count(*) AS total_encounters, avg(wait_time_minutes) AS avg_wait_time_minutes, avg(admitted) AS admission_rate FROM fact WHERE event_hour IS NOT NULL GROUP BY event_dayofweek, event_hour
