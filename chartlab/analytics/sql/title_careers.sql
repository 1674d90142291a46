-- Each title's debut, peak, reach and latest streams.
SELECT title, last(artist ORDER BY seen_at, row_seq) FILTER (artist IS NOT NULL) AS artist,
       min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at,
       first(position ORDER BY seen_at, row_seq) AS debut_position, min(position) AS peak_position,
       first(seen_at ORDER BY position, seen_at) AS peak_at, median(position) AS median_position,
       count(DISTINCT chart_id) AS n_charts, count(DISTINCT chart_day) AS n_days,
       count(DISTINCT chart_day) FILTER (position = 1) AS days_at_top,
       last(streams ORDER BY seen_at, row_seq) FILTER (streams IS NOT NULL) AS latest_streams
FROM ${charted_rows} GROUP BY title
