-- Whether each monitor's results were ever checked, for every report day of the run log.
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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_execution_id ORDER BY sent_at DESC, record_id DESC) AS rn,
         min(sent_at) OVER (PARTITION BY query_execution_id) AS first_sent_at,
         count(*) OVER (PARTITION BY query_execution_id) AS n_messages
  FROM triaged
),
latest AS (
  SELECT query_execution_id, feature_id, platform_id,
         CAST(timezone('UTC', first_sent_at) AS DATE) - 1 AS report_date,
         first_sent_at, sent_at AS last_sent_at, state AS last_state, n_messages,
         coalesce(state IN ('SUCCEEDED', 'FAILED', 'CANCELLED'), false) AS is_final,
         record_id AS last_record_id
  FROM ranked WHERE rn = 1
),
runs AS (
  SELECT l.report_date, l.feature_id, l.platform_id, l.query_execution_id,
         max(CASE t.action WHEN 'check' THEN 3 WHEN 'alert' THEN 2 ELSE 1 END) AS best
  FROM latest l JOIN triaged t ON t.query_execution_id = l.query_execution_id
  GROUP BY ALL
),
monitors(feature_id, platform_id) AS (
  VALUES ('olgil_epic', 'ios'), ('olgil_epic', 'android'), ('braze_epic', 'ios'),
         ('braze_epic', 'android'), ('olgil_banner', 'ios')
),
days AS (
  SELECT CAST(d AS DATE) AS report_date
  FROM (SELECT unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS d FROM latest)
)
SELECT d.report_date, m.feature_id, m.platform_id, count(r.query_execution_id) AS n_executions,
       CASE max(r.best) WHEN 3 THEN 'checked' WHEN 2 THEN 'run_failed' WHEN 1 THEN 'unfinished' ELSE 'not_started' END AS outcome
FROM days d CROSS JOIN monitors m
LEFT JOIN runs r ON r.report_date = d.report_date AND r.feature_id = m.feature_id AND r.platform_id = m.platform_id
GROUP BY ALL
