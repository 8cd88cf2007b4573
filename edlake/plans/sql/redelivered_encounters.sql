SELECT patient_id, patient_admission_date AS admission_date, patient_admission_time AS admission_time,
       merged AS merged_datetime, patient_gender AS gender, patient_age AS age, patient_race AS race,
       department_referral AS department, patient_admission_flag AS admitted_raw,
       patient_satisfaction_score AS satisfaction_score, patient_waittime AS wait_time_minutes,
       count(DISTINCT e.source_file) AS n_files, count(*) AS n_rows,
       min(f.received_at) AS first_received_at, max(f.received_at) AS last_received_at
FROM encounter_intake e LEFT JOIN intake_files f USING (source_file)
GROUP BY ALL
HAVING count(DISTINCT e.source_file) >= 2
