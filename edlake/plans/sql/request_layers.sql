-- Scoring requests parsed and validated, as DuckDB common table
-- expressions over the view admission_requests. Queries append their own
-- SELECT.
WITH
bodies AS (
    SELECT request_id, received_at, client, body,
           CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS body_ok
    FROM admission_requests
),
fields AS (
    SELECT request_id, received_at, client, body, body_ok,
        CASE WHEN body_ok THEN json_type(body, '$.age') END AS t_age,
        CASE WHEN body_ok THEN json_type(body, '$.gender') END AS t_gender,
        CASE WHEN body_ok THEN json_type(body, '$.race') END AS t_race,
        CASE WHEN body_ok THEN json_type(body, '$.department_id') END AS t_dep,
        CASE WHEN body_ok THEN json_type(body, '$.event_hour') END AS t_hour,
        CASE WHEN body_ok THEN json_type(body, '$.event_dayofweek') END AS t_dow,
        CASE WHEN body_ok THEN json_type(body, '$.wait_time_minutes') END AS t_wait
    FROM bodies
),
parsed AS (
    SELECT request_id, received_at, client, body, body_ok,
        {number_age} AS age,
        CASE WHEN t_gender = 'VARCHAR' THEN json_extract_string(body, '$.gender') END AS gender,
        CASE WHEN t_race = 'VARCHAR' THEN json_extract_string(body, '$.race') END AS race,
        CAST({whole_dep} AS BIGINT) AS department_id,
        CAST({whole_hour} AS INTEGER) AS event_hour,
        CAST({whole_dow} AS INTEGER) AS event_dayofweek,
        {number_wait} AS wait_time_minutes
    FROM fields
),
checked AS (
    SELECT *,
        CASE WHEN NOT body_ok THEN ['body']
             ELSE list_filter([
                 CASE WHEN age IS NULL OR age < 0 OR age > 120 THEN 'age' END,
                 CASE WHEN gender IS NULL THEN 'gender' END,
                 CASE WHEN race IS NULL THEN 'race' END,
                 CASE WHEN department_id IS NULL THEN 'department_id' END,
                 CASE WHEN event_hour IS NULL OR event_hour < 0 OR event_hour > 23 THEN 'event_hour' END,
                 CASE WHEN event_dayofweek IS NULL OR event_dayofweek < 0 OR event_dayofweek > 6 THEN 'event_dayofweek' END,
                 CASE WHEN wait_time_minutes IS NULL OR wait_time_minutes < 0 THEN 'wait_time_minutes' END
             ], lambda x: x IS NOT NULL) END AS errors
    FROM parsed
)
