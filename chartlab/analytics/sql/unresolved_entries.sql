-- The playlist entries that cannot be published, and why.
SELECT poll_id, position, chart_id, video_id, response_id, reason
FROM ${resolved_entries} WHERE reason IS NOT NULL
