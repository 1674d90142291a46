-- The title with most training rows, day by day beside its model.
WITH scored AS ${scored_rows}
SELECT title, chart_day, count(*) AS n_rows, count(DISTINCT chart_id) AS n_charts,
       min(position) AS best_position, max(streams) AS max_streams,
       avg(position) AS mean_position, avg(prediction) AS mean_prediction
FROM scored
WHERE chart_day IS NOT NULL
  AND title = (SELECT title FROM scored ORDER BY n_rows DESC, title LIMIT 1)
GROUP BY title, chart_day
