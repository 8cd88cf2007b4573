SELECT department, count(wait_time_minutes) AS n, quantile_cont(wait_time_minutes, 0.5) AS p50, quantile_cont(wait_time_minutes, 0.9) AS p90, quantile_cont(wait_time_minutes, 0.99) AS p99 FROM fact GROUP BY department
