SELECT event_date, total_encounters, avg_wait_time_minutes, admission_rate FROM gold_daily ORDER BY event_date NULLS LAST
