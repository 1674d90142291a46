-- The errors of the per-title models at each chart position.
SELECT position, count(*) AS n_rows, count(DISTINCT title) AS n_titles,
       avg(prediction) AS mean_prediction, avg(abs(prediction - position)) AS mae,
       sqrt(avg(pow(prediction - position, 2))) AS rmse,
       max(abs(prediction - position)) AS max_error
FROM ${scored_rows} GROUP BY position
