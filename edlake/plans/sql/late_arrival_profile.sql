SELECT s.event_date, count(*) AS encounters,
       count(*) FILTER (WHERE floor(date_diff('microsecond', s.event_datetime, f.received_at) / 1000000) > 604800) AS late_rows,
       max(CAST(floor(date_diff('microsecond', s.event_datetime, f.received_at) / 1000000) AS BIGINT)) AS max_lag_seconds,
       CAST(quantile_disc(floor(date_diff('microsecond', s.event_datetime, f.received_at) / 1000000), 0.5) AS BIGINT) AS median_lag_seconds
FROM silver s JOIN intake_files f USING (source_file)
WHERE s.event_date IS NOT NULL
GROUP BY s.event_date
