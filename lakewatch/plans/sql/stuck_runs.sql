-- Executions not final whose latest message up to as_of (the newest message) is 60 minutes old or more.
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
),
validated AS (
  SELECT record_id, sent_at, state, feature_id, platform_id, query_execution_id,
         CASE WHEN is_malformed THEN 'malformed'
              WHEN feature_id NOT IN ('olgil_epic', 'braze_epic', 'olgil_banner') THEN 'unknown_feature'
              WHEN platform_id NOT IN ('android', 'ios') THEN 'unknown_platform'
              WHEN feature_id = 'olgil_banner' AND platform_id = 'android' THEN 'unsupported_pair'
         END AS reject_reason
  FROM decoded
),
triaged AS (
  SELECT record_id, CAST(timezone('UTC', sent_at) AS DATE) - 1 AS report_date, feature_id, platform_id,
         query_execution_id, state,
         CASE WHEN state = 'SUCCEEDED' THEN 'check'
              WHEN state IN ('FAILED', 'CANCELLED') THEN 'alert' ELSE 'pending' END AS action,
         sent_at
  FROM validated WHERE reject_reason IS NULL
),
params AS (SELECT max(sent_at) AS as_of FROM run_log),
upto AS (SELECT t.* FROM triaged t, params WHERE t.sent_at <= params.as_of),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_execution_id ORDER BY sent_at DESC, record_id DESC) AS rn,
         count(*) OVER (PARTITION BY query_execution_id) AS n_messages
  FROM upto
)
SELECT query_execution_id, feature_id, platform_id, state AS last_state, sent_at AS last_sent_at, n_messages
FROM ranked, params
WHERE rn = 1 AND NOT coalesce(state IN ('SUCCEEDED', 'FAILED', 'CANCELLED'), false)
  AND sent_at <= params.as_of - INTERVAL 60 MINUTE
