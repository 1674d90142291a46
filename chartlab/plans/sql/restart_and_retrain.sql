-- The prediction index after the application has been stopped and started again.
WITH runs AS (
    SELECT 1 AS run_no, row_seq AS seq, * FROM chart_rows
    UNION ALL BY NAME
    SELECT 2 AS run_no, * FROM ${application_table}
),
points AS (
    SELECT *, (run_no, title) AS model FROM runs
    WHERE title IS NOT NULL AND streams IS NOT NULL AND position IS NOT NULL
)
SELECT run_no, title, position, prediction, artist, likes, streams, date_time AS datetime
FROM ${fitted_points}
QUALIFY row_number() OVER (PARTITION BY model ORDER BY seq) = 1
