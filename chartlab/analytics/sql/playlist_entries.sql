-- One row per poll and position of the saved playlists.
SELECT poll_id, position::INTEGER AS position, chart_id, polled_at, list_size,
       item.snippet.resourceId.videoId AS video_id, item.snippet.title AS title
FROM (SELECT poll_id, chart_id, polled_at, len(items)::INTEGER AS list_size,
             unnest(items) AS item, generate_subscripts(items, 1) AS position
      FROM (SELECT DISTINCT ON (poll_id) * FROM playlist_responses))
