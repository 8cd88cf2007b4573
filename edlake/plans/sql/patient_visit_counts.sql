SELECT patient_id, count(*) AS visits, min(event_datetime) AS first_visit, max(event_datetime) AS last_visit, count(DISTINCT department) FILTER (WHERE department <> 'nan') AS departments, coalesce(sum(admitted), 0) AS admissions FROM silver WHERE patient_id IS NOT NULL GROUP BY patient_id
