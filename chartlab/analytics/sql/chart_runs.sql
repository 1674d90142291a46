-- Every unbroken stay of a video on a chart, with its length and peak.
WITH islands AS (
    SELECT *, poll_no = max(poll_no) OVER (PARTITION BY chart_id) AS is_last,
           poll_no - row_number() OVER (PARTITION BY chart_id, video_id ORDER BY poll_no) AS island
    FROM ${listed_videos}
)
SELECT chart_id, video_id,
       row_number() OVER (PARTITION BY chart_id, video_id ORDER BY island) AS run_no,
       min(polled_at) AS entered_at, max(polled_at) AS last_seen_at, count(*) AS n_polls,
       arg_min(position, poll_no) AS entry_position, min(position) AS peak_position,
       bool_or(is_last) AS is_current
FROM islands GROUP BY chart_id, video_id, island
