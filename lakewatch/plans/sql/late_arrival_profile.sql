-- Rows and distinct ids per received day and days of delay after the UTC event day.
SELECT received_date, CAST(received_date - CAST(timezone('UTC', ts) AS DATE) AS INTEGER) AS lag_days,
       count(*) AS n_rows, count(DISTINCT page_view_id) AS n_ids
FROM pageview GROUP BY ALL
