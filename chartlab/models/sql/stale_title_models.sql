-- How the stored table's models fare on the topic, and which titles need retraining.
WITH trained AS (
    SELECT title, avg(position) AS mean_position,
           sqrt(avg(pow(prediction - position, 2))) AS training_rmse
    FROM ${scored_rows} GROUP BY title
)
SELECT title, count(*) AS n_rows, training_rmse,
       sqrt(avg(pow(prediction - position, 2))) AS rmse,
       sqrt(avg(pow(mean_position - position, 2))) AS baseline_rmse,
       coalesce(rmse > baseline_rmse + 0.001, true) AS is_stale
FROM ${stream_score_messages} LEFT JOIN trained USING (title)
GROUP BY title, training_rmse
