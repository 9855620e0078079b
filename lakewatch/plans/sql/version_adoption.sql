-- Daily page views per platform and version, their share of the platform's page views, first day seen.
WITH tagged AS (
  SELECT *, 'android' AS platform_id FROM pageview WHERE device_type LIKE '%ANDROID%'
  UNION ALL
  SELECT *, 'ios' AS platform_id FROM pageview WHERE device_type LIKE '%IOS%'
),
per_version AS (
  SELECT received_date, platform_id, browser_version, count(DISTINCT page_view_id) AS page_views
  FROM tagged GROUP BY ALL
),
per_platform AS (
  SELECT received_date, platform_id, count(DISTINCT page_view_id) AS platform_views FROM tagged GROUP BY ALL
)
SELECT v.received_date, v.platform_id, v.browser_version, v.page_views,
       CASE WHEN p.platform_views > 0 THEN CAST(v.page_views AS DOUBLE) / p.platform_views END AS share,
       min(v.received_date) OVER (PARTITION BY v.platform_id, v.browser_version) AS first_seen_date
FROM per_version v JOIN per_platform p ON p.received_date = v.received_date AND p.platform_id = v.platform_id
