-- Each monitor's daily total by received day against its total by UTC event day.
WITH params AS (
  SELECT min(received_date) AS start_date, max(received_date) AS end_date FROM pageview
),
matches_r AS (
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
counts_r AS (
  SELECT m.report_date, m.feature_id, m.platform_id, m.browser_version,
         count(DISTINCT m.page_view_id) AS impressions
  FROM matches_r m, params
  WHERE m.report_date BETWEEN params.start_date AND params.end_date
  GROUP BY ALL
),
days_r AS (
  SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS report_date FROM params
),
totals_r AS (
  SELECT d.report_date, mo.feature_id, mo.platform_id,
         CAST(coalesce(sum(c.impressions), 0) AS BIGINT) AS total_impressions
  FROM days_r d CROSS JOIN monitors mo
  LEFT JOIN counts_r c ON c.report_date = d.report_date AND c.feature_id = mo.feature_id AND c.platform_id = mo.platform_id
  GROUP BY ALL
),
matches_e AS (
  SELECT CAST(timezone('UTC', p.ts) AS DATE) AS report_date, 'olgil_epic' AS feature_id, 'ios' AS platform_id, p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%epic%' AND e.completed = false
  UNION ALL
  SELECT CAST(timezone('UTC', p.ts) AS DATE), 'olgil_epic', 'android', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%ANDROID%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%epic%' AND e.completed = true
  UNION ALL
  SELECT CAST(timezone('UTC', p.ts) AS DATE), 'braze_epic', 'ios', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.component_events) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND e.component.type = 'APP_EPIC' AND e.action = 'VIEW'
  UNION ALL
  SELECT CAST(timezone('UTC', p.ts) AS DATE), 'braze_epic', 'android', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.component_events) AS x(e)
  WHERE p.device_type LIKE '%ANDROID%' AND e.component.type = 'APP_EPIC' AND e.action = 'VIEW'
  UNION ALL
  SELECT CAST(timezone('UTC', p.ts) AS DATE), 'olgil_banner', 'ios', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%banner%' AND e.completed = false
),
monitors_unused(feature_id, platform_id) AS (
  VALUES ('olgil_epic', 'ios'), ('olgil_epic', 'android'), ('braze_epic', 'ios'),
         ('braze_epic', 'android'), ('olgil_banner', 'ios')
),
counts_e AS (
  SELECT m.report_date, m.feature_id, m.platform_id, m.browser_version,
         count(DISTINCT m.page_view_id) AS impressions
  FROM matches_e m, params
  WHERE m.report_date BETWEEN params.start_date AND params.end_date
  GROUP BY ALL
),
days_e AS (
  SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS report_date FROM params
),
totals_e AS (
  SELECT d.report_date, mo.feature_id, mo.platform_id,
         CAST(coalesce(sum(c.impressions), 0) AS BIGINT) AS total_impressions
  FROM days_e d CROSS JOIN monitors mo
  LEFT JOIN counts_e c ON c.report_date = d.report_date AND c.feature_id = mo.feature_id AND c.platform_id = mo.platform_id
  GROUP BY ALL
)
SELECT r.report_date, r.feature_id, r.platform_id, r.total_impressions AS by_received,
       e.total_impressions AS by_event, e.total_impressions - r.total_impressions AS difference
FROM totals_r r JOIN totals_e e
  ON e.report_date = r.report_date AND e.feature_id = r.feature_id AND e.platform_id = r.platform_id
