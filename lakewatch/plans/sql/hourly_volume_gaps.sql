-- Rows per platform and UTC hour from the first to the last event hour; empty hours are gaps.
WITH tagged AS (
  SELECT *, 'android' AS platform_id FROM pageview WHERE device_type LIKE '%ANDROID%'
  UNION ALL
  SELECT *, 'ios' AS platform_id FROM pageview WHERE device_type LIKE '%IOS%'
),
bounds AS (
  SELECT date_trunc('hour', min(timezone('UTC', ts))) AS lo, date_trunc('hour', max(timezone('UTC', ts))) AS hi
  FROM pageview WHERE ts IS NOT NULL
),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
platforms(platform_id) AS (VALUES ('android'), ('ios')),
counts AS (
  SELECT date_trunc('hour', timezone('UTC', ts)) AS hour, platform_id, count(*) AS n
  FROM tagged WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT h.hour, pl.platform_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows, c.n IS NULL AS is_gap
FROM hours h CROSS JOIN platforms pl
LEFT JOIN counts c ON c.hour = h.hour AND c.platform_id = pl.platform_id
