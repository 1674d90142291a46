-- For each video, the five others that most often share a chart with it.
WITH members AS (
    SELECT DISTINCT chart_id, polled_at::DATE AS chart_day, video_id FROM ${playlist_entries}
)
SELECT a.video_id,
       (row_number() OVER (PARTITION BY a.video_id ORDER BY count(*) DESC, b.video_id))::INTEGER
           AS companion_no,
       b.video_id AS companion_id, count(*) AS n_chart_days
FROM members a JOIN members b USING (chart_id, chart_day)
WHERE a.video_id <> b.video_id
GROUP BY a.video_id, b.video_id QUALIFY companion_no <= 5
