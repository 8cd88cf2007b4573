-- requests
SELECT CAST(date_trunc('month', received_at) AS DATE) AS month_start, client, count(*) AS requests,
       count(*) FILTER (WHERE len(errors) = 0) AS valid_requests,
       count(*) FILTER (WHERE request_id <> first_id) AS repeated_bodies
FROM (SELECT c.*, f.first_id FROM checked c
      JOIN (SELECT body, arg_min(request_id, (received_at, request_id)) AS first_id FROM admission_requests GROUP BY body) f USING (body))
GROUP BY ALL
