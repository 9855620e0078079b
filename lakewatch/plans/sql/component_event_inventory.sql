-- Per received day, component type and action: elements and distinct page views.
SELECT p.received_date, e.component.type AS component_type, e.action AS action, count(*) AS n_elements,
       count(DISTINCT p.page_view_id) AS n_page_views
FROM pageview p CROSS JOIN UNNEST(p.component_events) AS x(e)
WHERE e IS NOT NULL
GROUP BY ALL
