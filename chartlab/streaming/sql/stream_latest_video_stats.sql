-- Each video's latest title and counters.
SELECT video_id, response_id, fetched_at, title, streams, likes, comments,
       count(*) OVER (PARTITION BY video_id) AS n_readings
FROM ${view_readings}
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, response_id DESC) = 1
