-- Page views left after each condition of every monitor and day.
WITH steps AS (
  -- Per row and monitor: does each condition hold, in order?
  SELECT received_date AS report_date, page_view_id, browser_version, unnest([
    {'feature_id': 'olgil_epic', 'platform_id': 'ios', 's1': device_type LIKE '%IOS%', 's2': path NOT LIKE '%.mp3%',
     's3': len(list_filter(ab_tests, lambda e: e IS NOT NULL)) > 0,
     's4': len(list_filter(ab_tests, lambda e: e.name LIKE '%epic%')) > 0,
     's5': len(list_filter(ab_tests, lambda e: e.name LIKE '%epic%' AND NOT e.completed)) > 0},
    {'feature_id': 'olgil_epic', 'platform_id': 'android', 's1': device_type LIKE '%ANDROID%', 's2': path NOT LIKE '%.mp3%',
     's3': len(list_filter(ab_tests, lambda e: e IS NOT NULL)) > 0,
     's4': len(list_filter(ab_tests, lambda e: e.name LIKE '%epic%')) > 0,
     's5': len(list_filter(ab_tests, lambda e: e.name LIKE '%epic%' AND e.completed)) > 0},
    {'feature_id': 'braze_epic', 'platform_id': 'ios', 's1': device_type LIKE '%IOS%', 's2': true,
     's3': len(list_filter(component_events, lambda e: e IS NOT NULL)) > 0,
     's4': len(list_filter(component_events, lambda e: e.component.type = 'APP_EPIC')) > 0,
     's5': len(list_filter(component_events, lambda e: e.component.type = 'APP_EPIC' AND e.action = 'VIEW')) > 0},
    {'feature_id': 'braze_epic', 'platform_id': 'android', 's1': device_type LIKE '%ANDROID%', 's2': true,
     's3': len(list_filter(component_events, lambda e: e IS NOT NULL)) > 0,
     's4': len(list_filter(component_events, lambda e: e.component.type = 'APP_EPIC')) > 0,
     's5': len(list_filter(component_events, lambda e: e.component.type = 'APP_EPIC' AND e.action = 'VIEW')) > 0},
    {'feature_id': 'olgil_banner', 'platform_id': 'ios', 's1': device_type LIKE '%IOS%', 's2': path NOT LIKE '%.mp3%',
     's3': len(list_filter(ab_tests, lambda e: e IS NOT NULL)) > 0,
     's4': len(list_filter(ab_tests, lambda e: e.name LIKE '%banner%')) > 0,
     's5': len(list_filter(ab_tests, lambda e: e.name LIKE '%banner%' AND NOT e.completed)) > 0}
  ], recursive := true)
  FROM pageview
),
monitors(feature_id, platform_id) AS (
  VALUES ('olgil_epic', 'ios'), ('olgil_epic', 'android'), ('braze_epic', 'ios'),
         ('braze_epic', 'android'), ('olgil_banner', 'ios')
),
days AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM (SELECT unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY)) AS d FROM pageview)
),
funnel AS (
  SELECT d.report_date, m.feature_id, m.platform_id,
         count(DISTINCT CASE WHEN s1 THEN page_view_id END) AS on_platform,
         count(DISTINCT CASE WHEN s1 AND s2 THEN page_view_id END) AS on_path,
         count(DISTINCT CASE WHEN s1 AND s2 AND s3 THEN page_view_id END) AS with_elements,
         count(DISTINCT CASE WHEN s1 AND s2 AND s3 AND s4 THEN page_view_id END) AS named,
         count(DISTINCT CASE WHEN s1 AND s2 AND s3 AND s4 AND s5 THEN page_view_id END) AS matched
  FROM days d CROSS JOIN monitors m
  LEFT JOIN steps s ON s.report_date = d.report_date AND s.feature_id = m.feature_id AND s.platform_id = m.platform_id
  GROUP BY ALL
)
SELECT * FROM funnel
