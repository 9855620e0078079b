-- One row per A/B test element of each page view received in the range.
WITH params AS (
  SELECT min(received_date) AS start_date, max(received_date) AS end_date FROM pageview
)
SELECT p.page_view_id, p.received_date, p.device_type, p.browser_version, p.path,
       CAST(x.pos AS INTEGER) AS position, x.e.name AS test_name, x.e.completed AS completed
FROM pageview p, params,
     LATERAL (SELECT unnest(p.ab_tests) AS e, generate_subscripts(p.ab_tests, 1) AS pos) x
WHERE p.received_date BETWEEN params.start_date AND params.end_date
