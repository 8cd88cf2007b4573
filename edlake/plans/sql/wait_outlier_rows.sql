SELECT s.patient_id, s.event_datetime, s.department, s.wait_time_minutes, s.admitted,
       CASE WHEN s.wait_time_minutes < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM silver s
JOIN (SELECT admitted, quantile_cont(wait_time_minutes, 0.25) AS q1, quantile_cont(wait_time_minutes, 0.75) AS q3
      FROM silver WHERE admitted IS NOT NULL AND wait_time_minutes IS NOT NULL GROUP BY admitted) q USING (admitted)
WHERE s.wait_time_minutes IS NOT NULL
  AND (s.wait_time_minutes < q.q1 - 1.5 * (q.q3 - q.q1) OR s.wait_time_minutes > q.q3 + 1.5 * (q.q3 - q.q1))
