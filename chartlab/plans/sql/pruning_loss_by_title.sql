-- How much of each title's training data survives pruning, and which titles lose it all.
SELECT t.title, count(*) AS n_rows, count(history.row_seq) AS n_in_history,
       count(tenure.row_seq) AS n_in_tenure, n_in_tenure = 0 AS loses_model
FROM ${training_rows} t
LEFT JOIN ${prune_chart_table} history ON history.row_seq = t.row_seq
LEFT JOIN ${replay_tenure_rows} tenure ON tenure.row_seq = t.row_seq
GROUP BY t.title
