-- Per-version distinct page views of one monitor on its default day (the last UTC event day).
WITH params AS (
  SELECT max(CAST(timezone('UTC', ts) AS DATE)) AS day FROM pageview
),
matches AS (
  SELECT p.received_date AS report_date, 'olgil_epic' AS feature_id, 'ios' AS platform_id, p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%epic%' AND e.completed = false
  UNION ALL
  SELECT p.received_date, 'olgil_epic', 'android', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%ANDROID%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%epic%' AND e.completed = true
  UNION ALL
  SELECT p.received_date, 'braze_epic', 'ios', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.component_events) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND e.component.type = 'APP_EPIC' AND e.action = 'VIEW'
  UNION ALL
  SELECT p.received_date, 'braze_epic', 'android', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.component_events) AS x(e)
  WHERE p.device_type LIKE '%ANDROID%' AND e.component.type = 'APP_EPIC' AND e.action = 'VIEW'
  UNION ALL
  SELECT p.received_date, 'olgil_banner', 'ios', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%banner%' AND e.completed = false
)
SELECT m.report_date, m.feature_id, m.platform_id, m.browser_version,
       count(DISTINCT m.page_view_id) AS impressions
FROM matches m, params
WHERE m.report_date = params.day AND m.feature_id = 'braze_epic' AND m.platform_id = 'android'
GROUP BY ALL
