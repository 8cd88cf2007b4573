SELECT patient_id, source_file, age_d AS age, wait_d AS wait_time_minutes, sat_d AS satisfaction_score, list_filter([CASE WHEN bad_age THEN 'age' END, CASE WHEN bad_wait THEN 'wait' END, CASE WHEN bad_sat THEN 'satisfaction' END], lambda x: x IS NOT NULL) AS reasons FROM checked WHERE bad_age OR bad_wait OR bad_sat
