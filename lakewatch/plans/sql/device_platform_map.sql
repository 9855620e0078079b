-- Each device type, the platforms it counts for, and its rows.
SELECT device_type, coalesce(device_type LIKE '%ANDROID%', false) AS is_android,
       coalesce(device_type LIKE '%IOS%', false) AS is_ios, count(*) AS n_rows
FROM pageview GROUP BY device_type
