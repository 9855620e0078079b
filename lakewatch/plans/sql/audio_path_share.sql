-- Per received day: rows, audio-path rows, NULL paths and the audio share.
SELECT received_date, count(*) AS n_rows, count(*) FILTER (WHERE path LIKE '%.mp3%') AS n_audio,
       count(*) FILTER (WHERE path IS NULL) AS n_null_path,
       CAST(count(*) FILTER (WHERE path LIKE '%.mp3%') AS DOUBLE) / count(*) AS audio_share
FROM pageview GROUP BY received_date
