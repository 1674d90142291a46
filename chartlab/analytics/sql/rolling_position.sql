-- Each title's position on a chart, smoothed over the trailing 24 hours.
SELECT row_seq, chart_id, title, seen_at, count(*) OVER past_day AS n_rows,
       avg(position) OVER past_day AS mean_position, min(position) OVER past_day AS best_position
FROM ${charted_rows}
WINDOW past_day AS (PARTITION BY chart_id, title ORDER BY seen_at
                    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
