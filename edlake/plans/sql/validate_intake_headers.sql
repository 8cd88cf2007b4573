SELECT h.source_file, h.received_at, h.missing_columns, len(h.missing_columns) = 0 AS valid, coalesce(c.n, 0) AS data_rows FROM header_check h LEFT JOIN (SELECT source_file, count(*) AS n FROM encounter_intake GROUP BY source_file) c USING (source_file)
