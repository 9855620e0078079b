-- Back-to-back firing periods merged into incidents per function.
WITH alarm AS (
  SELECT component, to_timestamp(k * 300) AS window_start, to_timestamp(k * 300 + 300) AS window_end,
         CAST(sum(errors) AS BIGINT) AS errors
  FROM (SELECT *, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS k FROM function_errors)
  GROUP BY component, k
  HAVING sum(errors) >= 1
),
islands AS (
  SELECT *, epoch_us(window_start) // 300000000 - row_number() OVER (PARTITION BY component ORDER BY window_start) AS island
  FROM alarm
)
SELECT component, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS n_windows,
       CAST(sum(errors) AS BIGINT) AS errors
FROM islands GROUP BY component, island
