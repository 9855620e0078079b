-- Versions with several spellings that differ only in surrounding spaces or case.
WITH per_spelling AS (
  SELECT lower(trim(browser_version)) AS normalised_version, browser_version, count(*) AS n_rows
  FROM pageview WHERE browser_version IS NOT NULL GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY normalised_version) AS n_spellings
FROM per_spelling
QUALIFY count(*) OVER (PARTITION BY normalised_version) > 1
