-- The streamed worker's outbox equals the batch worker's alerts (stage PROD): run_failed for failed runs, check_failed for checked runs whose monitor fails.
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
params AS (
  SELECT min(report_date) AS start_date, max(report_date) AS end_date FROM triaged WHERE action = 'check'
),
matches AS (
  SELECT p.received_date AS report_date, 'olgil_epic' AS feature_id, 'ios' AS platform_id, p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%epic%' AND e.completed = false
  UNION ALL
  SELECT p.received_date, 'olgil_epic', 'android', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%ANDROID%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%epic%' AND e.completed = true
  UNION ALL
  SELECT p.received_date, 'braze_epic', 'ios', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.component_events) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND e.component.type = 'APP_EPIC' AND e.action = 'VIEW'
  UNION ALL
  SELECT p.received_date, 'braze_epic', 'android', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.component_events) AS x(e)
  WHERE p.device_type LIKE '%ANDROID%' AND e.component.type = 'APP_EPIC' AND e.action = 'VIEW'
  UNION ALL
  SELECT p.received_date, 'olgil_banner', 'ios', p.browser_version, p.page_view_id
  FROM pageview p CROSS JOIN UNNEST(p.ab_tests) AS x(e)
  WHERE p.device_type LIKE '%IOS%' AND p.path NOT LIKE '%.mp3%' AND e.name LIKE '%banner%' AND e.completed = false
),
monitors(feature_id, platform_id) AS (
  VALUES ('olgil_epic', 'ios'), ('olgil_epic', 'android'), ('braze_epic', 'ios'),
         ('braze_epic', 'android'), ('olgil_banner', 'ios')
),
counts AS (
  SELECT m.report_date, m.feature_id, m.platform_id, m.browser_version,
         count(DISTINCT m.page_view_id) AS impressions
  FROM matches m, params
  WHERE m.report_date BETWEEN params.start_date AND params.end_date
  GROUP BY ALL
),
days AS (
  SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS report_date FROM params
),
totals AS (
  SELECT d.report_date, mo.feature_id, mo.platform_id,
         CAST(coalesce(sum(c.impressions), 0) AS BIGINT) AS total_impressions
  FROM days d CROSS JOIN monitors mo
  LEFT JOIN counts c ON c.report_date = d.report_date AND c.feature_id = mo.feature_id AND c.platform_id = mo.platform_id
  GROUP BY ALL
),
checked AS (
  SELECT t.report_date, t.feature_id, t.platform_id, k.check_index, k.check_name,
         t.total_impressions AS actual, k.expected,
         t.total_impressions > k.expected AS is_acceptable,
         CASE WHEN k.expected = 0 THEN NULL
              ELSE round(CAST(CAST(CAST(t.total_impressions AS DOUBLE) / k.expected - 1 AS VARCHAR) AS DECIMAL(38, 20)), 2)
         END AS pc
  FROM totals t JOIN (SELECT DISTINCT * FROM monitor_checks) k
    ON k.feature_id = t.feature_id AND k.platform_id = t.platform_id
),
verdicts AS (
  SELECT report_date, feature_id, platform_id, check_index, check_name, actual, expected, is_acceptable,
         CAST(pc AS DECIMAL(22, 2)) AS percentage_change,
         'Actual impressions: ' || actual || ' | Expected impressions: ' || expected || ' | Percentage: ' ||
         CASE WHEN pc IS NULL THEN 'n/a'
              WHEN pc > 0 THEN format('{:,}', CAST(abs(pc) * 100 AS BIGINT)) || '% above the threshold'
              WHEN pc < 0 THEN format('{:,}', CAST(abs(pc) * 100 AS BIGINT)) || '% below the threshold'
              ELSE 'Threshold was met exactly' END AS result_information
  FROM checked
),
failures AS (
  SELECT report_date, feature_id, platform_id,
         'The following checks failed:' || chr(10) || chr(10) ||
         string_agg(check_name || ': ' || result_information, chr(10) ORDER BY check_index) AS message
  FROM verdicts WHERE NOT is_acceptable GROUP BY report_date, feature_id, platform_id
),
checked_keys AS (SELECT DISTINCT report_date, feature_id, platform_id FROM triaged WHERE action = 'check'),
failed_keys AS (SELECT DISTINCT report_date, feature_id, platform_id FROM triaged WHERE action = 'alert')
SELECT report_date, feature_id, platform_id, 'run_failed' AS kind, 'Check failed for ' || feature_id AS subject,
       'The query did not complete, so its results could not be checked.' AS message, 'email' AS channel,
       platform_id AS target, strftime(report_date, '%Y-%m-%d') || '/' || feature_id || '/' || platform_id AS result_ref
FROM failed_keys
UNION ALL
SELECT f.report_date, f.feature_id, f.platform_id, 'check_failed', 'Check failed for ' || f.feature_id, f.message,
       'email', f.platform_id, strftime(f.report_date, '%Y-%m-%d') || '/' || f.feature_id || '/' || f.platform_id
FROM failures f JOIN checked_keys k
  ON k.report_date = f.report_date AND k.feature_id = f.feature_id AND k.platform_id = f.platform_id
