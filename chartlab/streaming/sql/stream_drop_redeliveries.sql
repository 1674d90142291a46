-- The first delivery of every message.
SELECT msg_offset, chart_id, msg_time, octet_length(value) AS n_bytes
FROM topic_messages WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY chart_id, value ORDER BY msg_offset) = 1
