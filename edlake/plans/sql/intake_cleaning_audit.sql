SELECT h.source_file, len(h.missing_columns) = 0 AS valid, coalesce(r.n, 0) AS rows_read, CASE WHEN len(h.missing_columns) = 0 THEN coalesce(r.n, 0) - coalesce(k.rejected, 0) - coalesce(k.kept, 0) ELSE 0 END AS duplicates_removed, CASE WHEN len(h.missing_columns) = 0 THEN coalesce(k.rejected, 0) ELSE 0 END AS range_rejected, CASE WHEN len(h.missing_columns) = 0 THEN coalesce(k.kept, 0) ELSE 0 END AS rows_kept FROM header_check h LEFT JOIN (SELECT source_file, count(*) AS n FROM encounter_intake GROUP BY source_file) r USING (source_file) LEFT JOIN (SELECT source_file, count(*) FILTER (WHERE bad_age OR bad_wait OR bad_sat) AS rejected, count(*) FILTER (WHERE NOT (bad_age OR bad_wait OR bad_sat)) AS kept FROM checked GROUP BY source_file) k USING (source_file)
