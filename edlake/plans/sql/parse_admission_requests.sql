-- requests
SELECT request_id, received_at, client, body_ok, age, gender, race, department_id, event_hour, event_dayofweek, wait_time_minutes FROM parsed
