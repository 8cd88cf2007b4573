SELECT f.site_code, CAST(date_trunc('month', f.received_at) AS DATE) AS month_start,
       count(*) AS files,
       count(*) FILTER (WHERE len(h.missing_columns) > 0) AS invalid_files,
       sum(coalesce(r.n, 0)) AS rows_read,
       sum(CASE WHEN len(h.missing_columns) = 0 THEN coalesce(r.n, 0) - coalesce(k.rejected, 0) - coalesce(k.kept, 0) ELSE 0 END) AS duplicates_removed,
       sum(CASE WHEN len(h.missing_columns) = 0 THEN coalesce(k.rejected, 0) ELSE 0 END) AS range_rejected,
       sum(CASE WHEN len(h.missing_columns) = 0 THEN coalesce(k.kept, 0) ELSE 0 END) AS rows_kept,
       sum(coalesce(l.late, 0)) AS late_rows,
       CASE WHEN sum(CASE WHEN len(h.missing_columns) = 0 THEN coalesce(k.kept, 0) ELSE 0 END) = 0 THEN NULL
            ELSE sum(coalesce(l.late, 0)) / sum(CASE WHEN len(h.missing_columns) = 0 THEN coalesce(k.kept, 0) ELSE 0 END) END AS late_share
FROM intake_files f
JOIN header_check h USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM encounter_intake GROUP BY source_file) r USING (source_file)
LEFT JOIN (SELECT source_file, count(*) FILTER (WHERE bad_age OR bad_wait OR bad_sat) AS rejected,
                  count(*) FILTER (WHERE NOT (bad_age OR bad_wait OR bad_sat)) AS kept
           FROM checked GROUP BY source_file) k USING (source_file)
LEFT JOIN (SELECT s.source_file, count(*) FILTER (WHERE floor(date_diff('microsecond', s.event_datetime, m.received_at) / 1000000) > 604800) AS late
           FROM silver s JOIN intake_files m USING (source_file) WHERE s.event_datetime IS NOT NULL GROUP BY s.source_file) l USING (source_file)
GROUP BY f.site_code, CAST(date_trunc('month', f.received_at) AS DATE)
