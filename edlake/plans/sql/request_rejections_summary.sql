-- requests
SELECT r.request_date, r.field, r.rejected_requests, t.total_requests
FROM (SELECT CAST(received_at AS DATE) AS request_date, field, count(*) AS rejected_requests
      FROM (SELECT received_at, unnest(errors) AS field FROM checked WHERE len(errors) > 0)
      GROUP BY ALL) r
JOIN (SELECT CAST(received_at AS DATE) AS request_date, count(*) AS total_requests FROM checked GROUP BY 1) t USING (request_date)
