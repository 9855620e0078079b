-- Per received day and device type: NULL and empty nested arrays, NULL elements.
SELECT received_date, device_type, count(*) AS n_rows,
       count(*) FILTER (WHERE ab_tests IS NULL) AS ab_tests_null,
       count(*) FILTER (WHERE len(ab_tests) = 0) AS ab_tests_empty,
       count(*) FILTER (WHERE component_events IS NULL) AS component_events_null,
       count(*) FILTER (WHERE len(component_events) = 0) AS component_events_empty,
       CAST(coalesce(sum(coalesce(len(list_filter(ab_tests, lambda e: e IS NULL)), 0)
                         + coalesce(len(list_filter(component_events, lambda e: e IS NULL)), 0)), 0) AS BIGINT) AS null_elements
FROM pageview GROUP BY ALL
