-- Which videos climbed, fell, entered, returned or left from poll to poll.
SELECT chart_id, poll_id, video_id, position, previous_position,
       previous_position - position AS places_gained,
       CASE WHEN places_gained > 0 THEN 'up' WHEN places_gained < 0 THEN 'down'
            WHEN places_gained = 0 THEN 'same' WHEN position IS NULL THEN 'exit'
            WHEN poll_no > min(poll_no) OVER (PARTITION BY chart_id, video_id) THEN 're_entry'
            ELSE 'new' END AS movement
FROM ${poll_comparisons}
