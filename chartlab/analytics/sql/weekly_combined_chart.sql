-- All charts merged into a weekly top 100, with last week's rank.
WITH earned AS (
    SELECT title, chart_id, chart_day, date_trunc('week', chart_day)::DATE AS week_start,
           101 - min(position) AS day_points
    FROM ${charted_rows} GROUP BY ALL
),
ranked AS (
    SELECT week_start,
           row_number() OVER (
               PARTITION BY week_start ORDER BY sum(day_points) DESC, title
           ) AS week_rank,
           title, sum(day_points)::BIGINT AS points, count(DISTINCT chart_id) AS n_charts
    FROM earned GROUP BY week_start, title
)
SELECT r.*, b.week_rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.title = r.title AND b.week_start + 7 = r.week_start
WHERE r.week_rank <= 100
