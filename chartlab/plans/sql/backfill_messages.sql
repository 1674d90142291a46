-- Typed chart rows rebuilt from the retained topic, with the producer's own clock.
SELECT msg_offset, chart_id, msg_time::DATE AS msg_day, sent_at,
       id, title, artist, likes, comments, streams, position
FROM ${message_rows}
