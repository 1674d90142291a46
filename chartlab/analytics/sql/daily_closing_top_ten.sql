-- Each chart's top ten at the end of every day.
WITH entries AS ${playlist_entries},
days AS (
    SELECT chart_id,
           unnest(generate_series(min(polled_at)::DATE, max(polled_at)::DATE, INTERVAL 1 DAY))::DATE
               AS chart_day
    FROM entries GROUP BY chart_id
)
SELECT chart_id, chart_day, position, video_id, title, poll_id,
       (chart_day - polled_at::DATE)::INTEGER AS days_old
FROM days JOIN entries USING (chart_id)
WHERE polled_at::DATE <= chart_day AND position <= 10
QUALIFY rank() OVER (PARTITION BY chart_id, chart_day ORDER BY polled_at DESC, poll_id DESC) = 1
