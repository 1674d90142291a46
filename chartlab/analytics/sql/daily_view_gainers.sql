-- The 100 videos that gained most views on each day.
WITH closing AS (
    SELECT video_id, fetched_at::DATE AS chart_day,
           last(streams ORDER BY fetched_at, response_id) AS streams
    FROM ${view_readings} GROUP BY ALL
)
SELECT c.chart_day,
       row_number() OVER (PARTITION BY c.chart_day ORDER BY c.streams - b.streams DESC, c.video_id)
           AS day_rank,
       c.video_id, c.streams, c.streams - b.streams AS gain, gain / nullif(b.streams, 0) AS growth
FROM closing c JOIN closing b ON b.video_id = c.video_id AND b.chart_day + 1 = c.chart_day
QUALIFY day_rank <= 100
