-- How far out of order the topic delivers, per chart and day.
WITH delays AS (
    SELECT chart_id, msg_time::DATE AS msg_day,
           (epoch_us(max(msg_time) OVER (ORDER BY msg_offset)) - epoch_us(msg_time)) // 1000 AS late
    FROM topic_messages
)
SELECT chart_id, msg_day, count(*) AS n_messages, count(*) FILTER (late > 60000) AS n_over_minute,
       count(*) FILTER (late > 3300000) AS n_over_interval,
       list(late ORDER BY late)[(99 * count(*) + 99) // 100] AS p99_late_ms,
       max(late) AS max_late_ms
FROM delays GROUP BY chart_id, msg_day
