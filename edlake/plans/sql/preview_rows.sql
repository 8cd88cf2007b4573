SELECT patient_id, event_datetime, department, age, wait_time_minutes, admitted FROM silver ORDER BY event_datetime NULLS LAST, patient_id NULLS LAST, department NULLS LAST, age NULLS LAST, wait_time_minutes NULLS LAST, admitted NULLS LAST LIMIT 5
