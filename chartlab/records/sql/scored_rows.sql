-- The training rows with their title's line and prediction.
WITH points AS (SELECT *, title AS model FROM ${training_rows})
SELECT * FROM ${fitted_points}
