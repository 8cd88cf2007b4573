SELECT department, total_encounters, avg_wait_time_minutes, admission_rate FROM gold_departments ORDER BY total_encounters DESC, department
