-- Uploads linked into songs through the titles they have shared.
WITH RECURSIVE named AS MATERIALIZED (
    SELECT DISTINCT video_id, title FROM ${video_details} WHERE title <> ''
),
reach AS (
    SELECT video_id, video_id AS other FROM named
    UNION
    SELECT reach.video_id, b.video_id
    FROM reach JOIN named a ON a.video_id = reach.other JOIN named b ON b.title = a.title
)
SELECT reach.video_id, min(other) AS song_id, count(DISTINCT other) AS n_videos,
       count(DISTINCT title) AS n_titles
FROM reach JOIN named ON named.video_id = reach.other GROUP BY reach.video_id
