-- The first condition whose share of page views fell below half its share in the seven days before.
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
  FROM (SELECT unnest(generate_series(min(received_date) - 7, max(received_date), INTERVAL 1 DAY)) AS d FROM pageview)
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
),
totals AS (
  SELECT report_date, feature_id, platform_id, sum(n) AS total
  FROM (SELECT report_date, feature_id, platform_id, browser_version, count(DISTINCT page_view_id) AS n
        FROM steps WHERE s1 AND s2 AND s3 AND s4 AND s5 GROUP BY ALL)
  GROUP BY ALL
),
failing AS (
  SELECT DISTINCT f.report_date, f.feature_id, f.platform_id
  FROM funnel f
  JOIN monitor_checks c ON c.feature_id = f.feature_id AND c.platform_id = f.platform_id
  LEFT JOIN totals t ON t.report_date = f.report_date AND t.feature_id = f.feature_id AND t.platform_id = f.platform_id
  WHERE f.report_date >= (SELECT min(received_date) FROM pageview) AND coalesce(t.total, 0) <= c.expected
),
before AS (
  SELECT x.report_date, x.feature_id, x.platform_id, sum(f.on_platform) AS b1, sum(f.on_path) AS b2,
         sum(f.with_elements) AS b3, sum(f.named) AS b4, sum(f.matched) AS b5
  FROM failing x JOIN funnel f ON f.feature_id = x.feature_id AND f.platform_id = x.platform_id
       AND f.report_date BETWEEN x.report_date - 7 AND x.report_date - 1
  GROUP BY ALL
),
changes AS (
  SELECT x.report_date, x.feature_id, x.platform_id,
         f.on_platform / nullif(b1 / 7.0::DOUBLE, 0) AS c1,
         (f.on_path / nullif(f.on_platform, 0)) / nullif(b2 / nullif(b1, 0), 0) AS c2,
         (f.with_elements / nullif(f.on_path, 0)) / nullif(b3 / nullif(b2, 0), 0) AS c3,
         (f.named / nullif(f.with_elements, 0)) / nullif(b4 / nullif(b3, 0), 0) AS c4,
         (f.matched / nullif(f.named, 0)) / nullif(b5 / nullif(b4, 0), 0) AS c5
  FROM failing x JOIN funnel f USING (report_date, feature_id, platform_id)
  LEFT JOIN before b USING (report_date, feature_id, platform_id)
)
SELECT report_date, feature_id, platform_id,
       CASE WHEN c1 < 0.5 THEN 'on_platform' WHEN c2 < 0.5 THEN 'on_path' WHEN c3 < 0.5 THEN 'with_elements'
            WHEN c4 < 0.5 THEN 'named' WHEN c5 < 0.5 THEN 'matched' END AS lost_at,
       CASE WHEN c1 < 0.5 THEN c1 WHEN c2 < 0.5 THEN c2 WHEN c3 < 0.5 THEN c3
            WHEN c4 < 0.5 THEN c4 WHEN c5 < 0.5 THEN c5 END AS change
FROM changes
