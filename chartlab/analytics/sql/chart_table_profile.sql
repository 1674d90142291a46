-- Per chart, the stored rows that would break or mislead the jobs.
SELECT chart_id, count(*) AS n_rows, count(*) - count(title) AS n_no_title,
       count(*) - count(streams) AS n_no_streams, count(*) - count(position) AS n_no_position,
       count(*) FILTER (position < 1 OR position > 100) AS n_off_chart,
       count(*) - count(seen_at) AS n_bad_time,
       count(title) FILTER (streams IS NOT NULL AND position IS NOT NULL) AS n_trainable,
       count(*) - count(DISTINCT (id, date_time, title, artist, likes, comments, streams, position))
           AS n_repeats
FROM ${timed_rows} GROUP BY chart_id
