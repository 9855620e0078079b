-- Each catalog row with the first reason it names no monitor.
SELECT feature_id, platform_id, check_index, expected,
       CASE WHEN feature_id IS NULL OR feature_id NOT IN ('olgil_epic', 'braze_epic', 'olgil_banner') THEN 'unknown_feature'
            WHEN platform_id IS NULL OR platform_id NOT IN ('android', 'ios') THEN 'unknown_platform'
            WHEN feature_id = 'olgil_banner' AND platform_id = 'android' THEN 'unsupported_pair'
       END AS reject_reason
FROM (SELECT DISTINCT * FROM monitor_checks)
