-- Each playlist entry with its last response and the reason, if any, why it cannot be published.
WITH answers AS (
    SELECT * FROM ${video_details}
    QUALIFY row_number() OVER (PARTITION BY poll_id, video_id ORDER BY response_id DESC) = 1
)
SELECT e.*, a.* EXCLUDE (poll_id, video_id, title),
       CASE WHEN e.video_id IS NULL THEN 'no_video_id'
            WHEN e.title IS NULL THEN 'no_title'
            WHEN response_id IS NULL THEN 'no_response'
            WHEN NOT found THEN 'empty_response'
            WHEN a.title IS NULL THEN 'no_video_title'
            WHEN raw.viewCount || raw.likeCount || raw.commentCount IS NULL THEN 'missing_counter'
            WHEN streams IS NULL OR likes IS NULL OR comments IS NULL THEN 'bad_counter'
       END AS reason
FROM ${playlist_entries} e LEFT JOIN answers a ON a.poll_id = e.poll_id AND a.video_id = e.video_id
