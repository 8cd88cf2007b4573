SELECT CAST(date_trunc('month', date_id) AS DATE) AS month_start, department_id, department, count(*) AS total_encounters, avg(wait_time_minutes) AS avg_wait_time_minutes, avg(satisfaction_score) AS avg_satisfaction_score, avg(admitted) AS admission_rate FROM fact WHERE date_id IS NOT NULL GROUP BY 1, department_id, department
