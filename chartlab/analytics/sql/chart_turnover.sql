-- How much each chart's list changes per day.
SELECT chart_id, polled_at::DATE AS chart_day, count(DISTINCT poll_id) AS n_comparisons,
       count(*) - count(previous_position) AS n_entered, count(*) - count(position) AS n_left,
       count(position - previous_position) AS n_stayed,
       count(*) FILTER (position <> previous_position) AS n_moved,
       avg(abs(position - previous_position)) AS mean_move
FROM ${poll_comparisons} WHERE poll_no > 1 GROUP BY ALL
