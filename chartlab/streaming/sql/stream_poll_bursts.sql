-- The topic regrouped into the bursts that polls sent, to spot incomplete ones.
WITH paused AS (
    SELECT chart_id, msg_time, position,
           msg_time > lag(msg_time) OVER (PARTITION BY chart_id ORDER BY msg_time)
                      + INTERVAL 60 SECONDS AS opens
    FROM ${good_messages}
),
grouped AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY chart_id ORDER BY msg_time) AS burst
    FROM paused
)
SELECT chart_id, min(msg_time) AS started_at, max(msg_time) AS ended_at, count(*) AS n_messages,
       count(DISTINCT position) AS n_positions, max(position) AS last_position,
       min(position) = 1 AND n_positions = last_position AS is_complete
FROM grouped GROUP BY chart_id, burst
