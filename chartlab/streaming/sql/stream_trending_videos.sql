-- The views each video gains in sliding six-hour windows.
SELECT video_id, time_bucket(INTERVAL 2 HOURS, fetched_at) - to_hours(back) AS window_start,
       count(*) AS n_readings,
       first(streams ORDER BY fetched_at, response_id) AS first_streams,
       last(streams ORDER BY fetched_at, response_id) AS last_streams,
       last_streams - first_streams AS gain
FROM (SELECT *, unnest([0, 2, 4]) AS back FROM ${view_readings})
GROUP BY video_id, window_start HAVING count(*) >= 2
