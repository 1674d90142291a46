-- Messages, rejects and the highest view count per chart and hour.
SELECT chart_id, date_trunc('hour', msg_time) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (unusable IS NULL) AS n_good, count(unusable) AS n_bad,
       max(streams) FILTER (unusable IS NULL) AS max_streams
FROM ${message_fields} GROUP BY ALL
