-- The CSV lines that can train, with their title's line and prediction.
WITH points AS (
    SELECT *, title AS model FROM ${import_chart_csv}
    WHERE title IS NOT NULL AND streams IS NOT NULL AND position IS NOT NULL
)
SELECT * FROM ${fitted_points}
