-- Each chart entry with the last view count known when its poll began.
WITH known AS (
    SELECT * FROM ${view_readings}
    QUALIFY row_number() OVER (PARTITION BY video_id, fetched_at ORDER BY response_id DESC) = 1
)
SELECT e.poll_id, position, chart_id, e.video_id, streams, fetched_at AS known_at, response_id
FROM ${playlist_entries} e
ASOF LEFT JOIN known k ON k.video_id = e.video_id AND k.fetched_at <= e.polled_at
WHERE e.video_id IS NOT NULL
