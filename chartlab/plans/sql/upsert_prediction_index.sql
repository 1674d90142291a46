-- Each title's current document after retraining week by week.
WITH points AS (
    SELECT *, date_trunc('week', seen_at)::DATE AS week_start, (week_start, title) AS model
    FROM ${training_rows} WHERE seen_at IS NOT NULL
)
SELECT title, week_start, count(DISTINCT week_start) OVER (PARTITION BY title) AS n_versions,
       position, prediction, artist, likes, streams, date_time AS datetime
FROM ${fitted_points}
QUALIFY row_number() OVER (PARTITION BY title ORDER BY week_start DESC, row_seq) = 1
