-- One row per component event element of each page view received in the range.
WITH params AS (
  SELECT min(received_date) AS start_date, max(received_date) AS end_date FROM pageview
)
SELECT p.page_view_id, p.received_date, p.device_type, p.browser_version,
       CAST(x.pos AS INTEGER) AS position, x.e.component.type AS component_type, x.e.action AS action
FROM pageview p, params,
     LATERAL (SELECT unnest(p.component_events) AS e, generate_subscripts(p.component_events, 1) AS pos) x
WHERE p.received_date BETWEEN params.start_date AND params.end_date
