-- Per received day: rows and NULLs of every column.
SELECT received_date, count(*) AS n_rows,
       count(*) FILTER (WHERE page_view_id IS NULL) AS null_page_view_id,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE path IS NULL) AS null_path,
       count(*) FILTER (WHERE device_type IS NULL) AS null_device_type,
       count(*) FILTER (WHERE browser_version IS NULL) AS null_browser_version,
       count(*) FILTER (WHERE ab_tests IS NULL) AS null_ab_tests,
       count(*) FILTER (WHERE component_events IS NULL) AS null_component_events
FROM pageview GROUP BY received_date
