-- Five-minute periods in which a function had at least one error.
WITH alarm AS (
  SELECT component, to_timestamp(k * 300) AS window_start, to_timestamp(k * 300 + 300) AS window_end,
         CAST(sum(errors) AS BIGINT) AS errors
  FROM (SELECT *, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS k FROM function_errors)
  GROUP BY component, k
  HAVING sum(errors) >= 1
)
SELECT * FROM alarm
