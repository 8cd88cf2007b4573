SELECT admitted_raw, count(*) AS rows, CAST(CASE WHEN lower(regexp_replace(admitted_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('admission', '1', 'true', 'yes') THEN 1 WHEN lower(regexp_replace(admitted_raw, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('not admission', '0', 'false', 'no') THEN 0 END AS INTEGER) AS admitted FROM scan GROUP BY admitted_raw
