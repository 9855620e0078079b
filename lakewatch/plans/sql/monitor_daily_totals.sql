-- Total impressions per monitor and day, zeros included, over the whole received range.
WITH params AS (
  SELECT min(received_date) AS start_date, max(received_date) AS end_date FROM pageview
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
monitors(feature_id, platform_id) AS (
  VALUES ('olgil_epic', 'ios'), ('olgil_epic', 'android'), ('braze_epic', 'ios'),
         ('braze_epic', 'android'), ('olgil_banner', 'ios')
),
counts AS (
  SELECT m.report_date, m.feature_id, m.platform_id, m.browser_version,
         count(DISTINCT m.page_view_id) AS impressions
  FROM matches m, params
  WHERE m.report_date BETWEEN params.start_date AND params.end_date
  GROUP BY ALL
),
days AS (
  SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS report_date FROM params
),
totals AS (
  SELECT d.report_date, mo.feature_id, mo.platform_id,
         CAST(coalesce(sum(c.impressions), 0) AS BIGINT) AS total_impressions
  FROM days d CROSS JOIN monitors mo
  LEFT JOIN counts c ON c.report_date = d.report_date AND c.feature_id = mo.feature_id AND c.platform_id = mo.platform_id
  GROUP BY ALL
)
SELECT * FROM totals
