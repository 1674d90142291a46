-- Dashboard figures by artist and day, by artist, by day and overall.
SELECT ['artist_day', 'artist', 'day', 'all'][grouping(artist, chart_day) + 1] AS grain,
       artist, chart_day, count(*) AS n_rows, count(DISTINCT title) AS n_titles,
       count(DISTINCT chart_id) AS n_charts, min(position) AS best_position,
       avg(position) AS mean_position, max(streams) AS max_streams
FROM ${timed_rows} WHERE seen_at IS NOT NULL
GROUP BY CUBE (artist, chart_day) HAVING count(*) > 0
