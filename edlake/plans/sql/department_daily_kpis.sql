SELECT date_id AS event_date, department_id, department, count(*) AS total_encounters, avg(wait_time_minutes) AS avg_wait_time_minutes, avg(satisfaction_score) AS avg_satisfaction_score, avg(admitted) AS admission_rate FROM fact GROUP BY date_id, department_id, department
