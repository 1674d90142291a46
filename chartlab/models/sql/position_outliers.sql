-- The rows whose position is far from what their streams predict.
SELECT row_seq, chart_id, title, streams, position, position - prediction AS residual,
       sqrt(avg(pow(position - prediction, 2)) OVER (PARTITION BY title)) AS title_rmse
FROM ${scored_rows}
QUALIFY abs(residual) > 3 * title_rmse + 0.001
