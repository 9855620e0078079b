-- The 3 versions with most impressions per monitor and day.
WITH params AS (
  SELECT start_date AS start_date, end_date AS end_date, start_date AS report_start
  FROM (SELECT min(received_date) AS start_date, max(received_date) AS end_date FROM pageview)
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
),
counts AS (
  SELECT m.report_date, m.feature_id, m.platform_id, m.browser_version,
         count(DISTINCT m.page_view_id) AS impressions
  FROM matches m, params
  WHERE m.report_date BETWEEN params.start_date AND params.end_date
  GROUP BY ALL
),
ranked AS (
  SELECT report_date, feature_id, platform_id,
         CAST(row_number() OVER (PARTITION BY report_date, feature_id, platform_id
                                 ORDER BY impressions DESC, browser_version ASC NULLS LAST) AS INTEGER) AS rank,
         browser_version, impressions
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 3
