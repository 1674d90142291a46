-- One row per saved video response, with its artist and typed counters.
SELECT * EXCLUDE (raw) FROM ${video_details}
