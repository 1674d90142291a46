-- The view counts below an earlier count of the same video.
SELECT response_id, video_id, fetched_at, streams, lag(streams) OVER fetches AS previous_streams,
       max(streams) OVER fetches AS earlier_peak, earlier_peak - streams AS shortfall
FROM ${view_readings}
WINDOW fetches AS (PARTITION BY video_id ORDER BY fetched_at, response_id)
QUALIFY shortfall > 0
