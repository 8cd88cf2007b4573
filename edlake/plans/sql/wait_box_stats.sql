SELECT admitted, n, q1, median, q3,
       least(coalesce((SELECT min(wait_time_minutes) FROM silver t WHERE t.admitted = q.admitted AND t.wait_time_minutes >= q1 - 1.5 * (q3 - q1)), q1), q1) AS whisker_low,
       greatest(coalesce((SELECT max(wait_time_minutes) FROM silver t WHERE t.admitted = q.admitted AND t.wait_time_minutes <= q3 + 1.5 * (q3 - q1)), q3), q3) AS whisker_high,
       (SELECT count(*) FROM silver t WHERE t.admitted = q.admitted AND t.wait_time_minutes IS NOT NULL
          AND (t.wait_time_minutes < q1 - 1.5 * (q3 - q1) OR t.wait_time_minutes > q3 + 1.5 * (q3 - q1))) AS outliers
FROM (SELECT admitted, count(*) AS n, quantile_cont(wait_time_minutes, 0.25) AS q1,
             quantile_cont(wait_time_minutes, 0.5) AS median, quantile_cont(wait_time_minutes, 0.75) AS q3
      FROM silver WHERE admitted IS NOT NULL AND wait_time_minutes IS NOT NULL GROUP BY admitted) q
