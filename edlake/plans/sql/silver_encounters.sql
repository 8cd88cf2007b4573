SELECT patient_id, admission_date, admission_time, merged_datetime, gender, age, race, department, satisfaction_score, wait_time_minutes, intake_note, source_file, arrival_datetime, event_datetime, event_date, event_hour, event_dayofweek, event_month, admitted FROM silver
