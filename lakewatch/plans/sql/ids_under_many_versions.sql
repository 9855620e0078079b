-- Ids recorded under two or more versions, NULL counting as one version.
SELECT page_view_id, count(*) AS n_rows,
       count(DISTINCT browser_version) + max(CASE WHEN browser_version IS NULL THEN 1 ELSE 0 END) AS n_versions,
       min(received_date) AS first_received, max(received_date) AS last_received
FROM pageview WHERE page_view_id IS NOT NULL
GROUP BY page_view_id
HAVING count(DISTINCT browser_version) + max(CASE WHEN browser_version IS NULL THEN 1 ELSE 0 END) >= 2
