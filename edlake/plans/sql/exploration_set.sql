SELECT age, wait_time_minutes, event_hour, event_dayofweek, event_month, department, gender, race, admitted FROM silver WHERE admitted IS NOT NULL
