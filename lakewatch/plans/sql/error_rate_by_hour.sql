-- Hourly errors, invocations and error rate per function.
SELECT component, to_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600) AS hour,
       CAST(coalesce(sum(errors), 0) AS BIGINT) AS errors, CAST(sum(invocations) AS BIGINT) AS invocations,
       CASE WHEN sum(invocations) <> 0 THEN CAST(coalesce(sum(errors), 0) AS DOUBLE) / sum(invocations) END AS error_rate
FROM function_errors GROUP BY ALL
