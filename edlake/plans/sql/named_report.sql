SELECT strftime(event_date, '%Y-%m-%d') AS event_date, total_encounters, avg_wait_time_minutes, admission_rate FROM gold_daily ORDER BY gold_daily.event_date NULLS LAST
