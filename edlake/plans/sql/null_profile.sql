SELECT column_name, null_rows, nan_rows, (SELECT count(*) FROM silver) AS total_rows FROM (
    SELECT 'patient_id' AS column_name, count(*) FILTER (WHERE patient_id IS NULL) AS null_rows, count(*) FILTER (WHERE patient_id = 'nan') AS nan_rows FROM silver
    UNION ALL SELECT 'admission_date', count(*) FILTER (WHERE admission_date IS NULL), count(*) FILTER (WHERE admission_date = 'nan') FROM silver
    UNION ALL SELECT 'admission_time', count(*) FILTER (WHERE admission_time IS NULL), count(*) FILTER (WHERE admission_time = 'nan') FROM silver
    UNION ALL SELECT 'merged_datetime', count(*) FILTER (WHERE merged_datetime IS NULL), 0 FROM silver
    UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL), count(*) FILTER (WHERE gender = 'nan') FROM silver
    UNION ALL SELECT 'age', count(*) FILTER (WHERE age IS NULL), 0 FROM silver
    UNION ALL SELECT 'race', count(*) FILTER (WHERE race IS NULL), count(*) FILTER (WHERE race = 'nan') FROM silver
    UNION ALL SELECT 'department', count(*) FILTER (WHERE department IS NULL), count(*) FILTER (WHERE department = 'nan') FROM silver
    UNION ALL SELECT 'satisfaction_score', count(*) FILTER (WHERE satisfaction_score IS NULL), 0 FROM silver
    UNION ALL SELECT 'wait_time_minutes', count(*) FILTER (WHERE wait_time_minutes IS NULL), 0 FROM silver
    UNION ALL SELECT 'intake_note', count(*) FILTER (WHERE intake_note IS NULL), count(*) FILTER (WHERE intake_note = 'nan') FROM silver
    UNION ALL SELECT 'source_file', count(*) FILTER (WHERE source_file IS NULL), count(*) FILTER (WHERE source_file = 'nan') FROM silver
    UNION ALL SELECT 'arrival_datetime', count(*) FILTER (WHERE arrival_datetime IS NULL), 0 FROM silver
    UNION ALL SELECT 'event_datetime', count(*) FILTER (WHERE event_datetime IS NULL), 0 FROM silver
    UNION ALL SELECT 'event_date', count(*) FILTER (WHERE event_date IS NULL), 0 FROM silver
    UNION ALL SELECT 'event_hour', count(*) FILTER (WHERE event_hour IS NULL), 0 FROM silver
    UNION ALL SELECT 'event_dayofweek', count(*) FILTER (WHERE event_dayofweek IS NULL), 0 FROM silver
    UNION ALL SELECT 'event_month', count(*) FILTER (WHERE event_month IS NULL), 0 FROM silver
    UNION ALL SELECT 'admitted', count(*) FILTER (WHERE admitted IS NULL), 0 FROM silver
)
