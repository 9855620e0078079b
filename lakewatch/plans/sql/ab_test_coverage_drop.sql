-- Per received day and platform: share of rows with A/B test data against the mean of the previous 7 days.
WITH tagged AS (
  SELECT received_date, ab_tests, 'android' AS platform_id FROM pageview WHERE device_type LIKE '%ANDROID%'
  UNION ALL
  SELECT received_date, ab_tests, 'ios' AS platform_id FROM pageview WHERE device_type LIKE '%IOS%'
),
per_day AS (
  SELECT received_date, platform_id, count(*) AS n_rows,
         count(*) FILTER (WHERE len(ab_tests) > 0) AS n_with_ab_tests,
         CAST(count(*) FILTER (WHERE len(ab_tests) > 0) AS DOUBLE) / count(*) AS coverage
  FROM tagged GROUP BY ALL
),
based AS (
  SELECT d.*, (SELECT avg(b.coverage) FROM per_day b
               WHERE b.platform_id = d.platform_id
                 AND b.received_date BETWEEN d.received_date - 7 AND d.received_date - 1) AS baseline
  FROM per_day d
)
SELECT received_date, platform_id, n_rows, n_with_ab_tests, coverage, baseline,
       coalesce(coverage < 0.5 * baseline, false) AS is_drop
FROM based
