-- Accepted messages re-encoded as canonical JSON.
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
)
SELECT record_id,
       CAST(json_object('monitoringEvent', json_object('featureId', feature_id, 'platformId', platform_id),
                        'queryExecutionId', query_execution_id) AS VARCHAR) AS body
FROM validated WHERE reject_reason IS NULL
