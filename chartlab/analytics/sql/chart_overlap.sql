-- The pairs of charts that share at least a fifth of their videos.
WITH members AS (
    SELECT chart_id, video_id, count(*) OVER (PARTITION BY chart_id) AS size
    FROM ${playlist_entries} WHERE video_id IS NOT NULL GROUP BY chart_id, video_id
)
SELECT a.chart_id AS chart_a, b.chart_id AS chart_b, count(*) AS n_shared,
       a.size + b.size - count(*) AS n_union, n_shared / n_union AS similarity
FROM members a JOIN members b ON a.video_id = b.video_id AND a.chart_id < b.chart_id
GROUP BY a.chart_id, b.chart_id, a.size, b.size HAVING 5 * n_shared >= n_union
