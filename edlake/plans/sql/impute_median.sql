SELECT 'age' AS feature, median(age) AS fill_value, count(*) FILTER (WHERE age IS NULL) AS n_missing FROM training UNION ALL SELECT 'event_hour', median(event_hour), count(*) FILTER (WHERE event_hour IS NULL) FROM training UNION ALL SELECT 'event_dayofweek', median(event_dayofweek), count(*) FILTER (WHERE event_dayofweek IS NULL) FROM training UNION ALL SELECT 'wait_time_minutes', median(wait_time_minutes), count(*) FILTER (WHERE wait_time_minutes IS NULL) FROM training
