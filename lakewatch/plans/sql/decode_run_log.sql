-- Typed ids of each run-log message, or a malformed flag.
WITH parsed AS (
  SELECT record_id, sent_at, state, body,
         CASE WHEN coalesce(json_valid(body), false) THEN
           coalesce(json_type(body, '$.monitoringEvent.featureId') = 'VARCHAR'
                    AND json_type(body, '$.monitoringEvent.platformId') = 'VARCHAR'
                    AND json_type(body, '$.queryExecutionId') = 'VARCHAR', false)
         ELSE false END AS ok
  FROM run_log
),
decoded AS (
  SELECT record_id, sent_at, state,
         CASE WHEN ok THEN json_extract_string(body, '$.monitoringEvent.featureId') END AS feature_id,
         CASE WHEN ok THEN json_extract_string(body, '$.monitoringEvent.platformId') END AS platform_id,
         CASE WHEN ok THEN json_extract_string(body, '$.queryExecutionId') END AS query_execution_id,
         NOT ok AS is_malformed
  FROM parsed
)
SELECT * FROM decoded
