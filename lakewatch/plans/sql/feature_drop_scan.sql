-- Days on which an A/B test or a component lost half its usual page views on a platform.
WITH elements AS (
  SELECT received_date, device_type, page_view_id, 'ab_test' AS kind, e.name AS name, CAST(e.completed AS VARCHAR) AS detail
  FROM pageview CROSS JOIN UNNEST(ab_tests) AS x(e)
  UNION ALL
  SELECT received_date, device_type, page_view_id, 'component', e.component.type, e.action
  FROM pageview CROSS JOIN UNNEST(component_events) AS x(e)
),
daily AS (
  SELECT received_date, p.platform_id, kind, name, detail, count(DISTINCT page_view_id) AS page_views
  FROM elements JOIN (VALUES ('android', '%ANDROID%'), ('ios', '%IOS%')) AS p(platform_id, marker) ON device_type LIKE marker
  WHERE name IS NOT NULL AND detail IS NOT NULL
  GROUP BY ALL
),
days AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM (SELECT unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY)) AS d FROM pageview)
),
features AS (SELECT DISTINCT platform_id, kind, name, detail FROM daily),
compared AS (
  SELECT d.report_date, f.*, coalesce(sum(x.page_views) FILTER (x.received_date = d.report_date), 0) AS page_views,
         coalesce(sum(x.page_views) FILTER (x.received_date < d.report_date), 0) / 7 AS baseline
  FROM days d CROSS JOIN features f
  LEFT JOIN daily x ON x.platform_id = f.platform_id AND x.kind = f.kind AND x.name = f.name AND x.detail = f.detail
       AND x.received_date BETWEEN d.report_date - 7 AND d.report_date
  GROUP BY ALL
)
SELECT report_date, platform_id, kind, name, detail, CAST(page_views AS BIGINT) AS page_views, baseline
FROM compared WHERE baseline >= 20 AND page_views < 0.5 * baseline
