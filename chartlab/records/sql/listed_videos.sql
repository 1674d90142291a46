-- Each video's best position in each poll, with the poll's number within its chart.
SELECT chart_id, poll_id, polled_at, video_id, min(position) AS position,
       dense_rank() OVER (PARTITION BY chart_id ORDER BY polled_at, poll_id) AS poll_no
FROM ${playlist_entries}
WHERE video_id IS NOT NULL
GROUP BY chart_id, poll_id, polled_at, video_id
