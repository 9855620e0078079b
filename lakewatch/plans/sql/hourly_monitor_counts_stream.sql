-- Hourly impressions per monitor: distinct (version, id) pairs per UTC event hour.
WITH matches AS (
  SELECT date_trunc('hour', timezone('UTC', p.ts)) AS hour, 'olgil_epic' AS feature_id, 'ios' AS platform_id, p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%epic%' AND e.completed = false
  UNION ALL
  SELECT date_trunc('hour', timezone('UTC', p.ts)), 'olgil_epic', 'android', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%ANDROID%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%epic%' AND e.completed = true
  UNION ALL
  SELECT date_trunc('hour', timezone('UTC', p.ts)), 'braze_epic', 'ios', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.component_events) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND e.component.type = 'APP_EPIC' AND e.action = 'VIEW'
  UNION ALL
  SELECT date_trunc('hour', timezone('UTC', p.ts)), 'braze_epic', 'android', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.component_events) AS x(e)
  WHERE p.device_type LIKE '%ANDROID%' AND e.component.type = 'APP_EPIC' AND e.action = 'VIEW'
  UNION ALL
  SELECT date_trunc('hour', timezone('UTC', p.ts)), 'olgil_banner', 'ios', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%banner%' AND e.completed = false
)
SELECT hour, feature_id, platform_id,
       count(DISTINCT (coalesce('v' || browser_version, 'n'), page_view_id)) AS impressions
FROM matches WHERE hour IS NOT NULL AND page_view_id IS NOT NULL
GROUP BY ALL
