-- Per received day: rows, NULL ids, distinct ids, exact copies and repeated ids.
WITH per_id AS (
  SELECT received_date, page_view_id, count(*) AS n FROM pageview GROUP BY ALL
),
distinct_rows AS (
  SELECT received_date, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM pageview) GROUP BY ALL
)
SELECT i.received_date, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE page_view_id IS NULL), 0) AS BIGINT) AS n_null_ids,
       count(page_view_id) AS n_distinct_ids,
       CAST(sum(n) - any_value(d.n_distinct_rows) AS BIGINT) AS n_exact_copies,
       count(*) FILTER (WHERE page_view_id IS NOT NULL AND n > 1) AS n_repeated_ids
FROM per_id i JOIN distinct_rows d ON d.received_date = i.received_date
GROUP BY i.received_date
