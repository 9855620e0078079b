-- Per received day and test name: elements, completion flags and distinct page views.
SELECT p.received_date, e.name AS test_name, count(*) AS n_elements,
       count(*) FILTER (WHERE e.completed = true) AS n_completed,
       count(*) FILTER (WHERE e.completed = false) AS n_not_completed,
       count(*) FILTER (WHERE e.completed IS NULL) AS n_completed_null,
       count(DISTINCT p.page_view_id) AS n_page_views
FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
WHERE e IS NOT NULL
GROUP BY ALL
