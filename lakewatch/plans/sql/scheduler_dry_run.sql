-- The five scheduled monitors with their number of checks.
WITH monitors(feature_id, platform_id) AS (
  VALUES ('olgil_epic', 'ios'), ('olgil_epic', 'android'), ('braze_epic', 'ios'),
         ('braze_epic', 'android'), ('olgil_banner', 'ios')
)
SELECT mo.feature_id, mo.platform_id, CAST(count(k.check_index) AS BIGINT) AS n_checks
FROM monitors mo LEFT JOIN (SELECT DISTINCT * FROM monitor_checks) k
  ON k.feature_id = mo.feature_id AND k.platform_id = mo.platform_id
GROUP BY ALL
