-- Impressions per page view of each monitor and version, beside all other versions' rate.
WITH matches AS (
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
impressions AS (
  SELECT feature_id, platform_id, browser_version, sum(n) AS impressions
  FROM (SELECT report_date, feature_id, platform_id, browser_version, count(DISTINCT page_view_id) AS n FROM matches GROUP BY ALL)
  GROUP BY ALL
),
adoption AS (
  SELECT platform_id, browser_version, sum(n) AS page_views
  FROM (
    SELECT received_date, 'android' AS platform_id, browser_version, count(DISTINCT page_view_id) AS n
    FROM pageview WHERE device_type LIKE '%ANDROID%' GROUP BY ALL
    UNION ALL
    SELECT received_date, 'ios', browser_version, count(DISTINCT page_view_id)
    FROM pageview WHERE device_type LIKE '%IOS%' GROUP BY ALL
  )
  GROUP BY ALL
),
each AS (
  SELECT m.feature_id, m.platform_id, a.browser_version, CAST(a.page_views AS BIGINT) AS page_views,
         CAST(coalesce(i.impressions, 0) AS BIGINT) AS impressions
  FROM monitors m JOIN adoption a ON a.platform_id = m.platform_id
  LEFT JOIN impressions i ON i.feature_id = m.feature_id AND i.platform_id = m.platform_id
       AND i.browser_version IS NOT DISTINCT FROM a.browser_version
),
sums AS (SELECT feature_id, platform_id, sum(page_views) AS p, sum(impressions) AS i FROM each GROUP BY ALL)
SELECT e.*, e.impressions / nullif(e.page_views, 0) AS rate,
       (s.i - e.impressions) / nullif(s.p - e.page_views, 0) AS other_rate
FROM each e JOIN sums s USING (feature_id, platform_id)
