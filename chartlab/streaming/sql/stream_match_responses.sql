-- Playlist entries paired with their video responses while both stream in.
SELECT poll_id, position, response_id, chart_id, video_id, fetched_at, streams
FROM ${playlist_entries} e JOIN ${video_details} v USING (poll_id, video_id)
WHERE fetched_at BETWEEN polled_at AND polled_at + INTERVAL 55 MINUTES
