-- Every title's model, kept current as records arrive.
WITH points AS (SELECT title, streams, position, title AS model FROM ${message_rows})
SELECT DISTINCT ON (title) title, n_rows, slope, intercept, r2 FROM ${fitted_points}
