-- For each poll, every video in it or in its chart's previous poll, with both positions.
WITH listed AS ${listed_videos}
SELECT *
FROM (SELECT chart_id, poll_no, video_id, position FROM listed) this
FULL JOIN (SELECT chart_id, poll_no + 1 AS poll_no, video_id, position AS previous_position
           FROM listed) earlier USING (chart_id, poll_no, video_id)
JOIN (SELECT DISTINCT chart_id, poll_no, poll_id, polled_at FROM listed) polls
    USING (chart_id, poll_no)
