-- Each chart's newest rows in the order that the models expect.
WITH newest AS (
    SELECT * FROM ${scored_rows}
    QUALIFY row_number() OVER (PARTITION BY chart_id, position ORDER BY row_seq DESC) = 1
)
SELECT chart_id, position, row_seq, title, streams, prediction,
       row_number() OVER (PARTITION BY chart_id ORDER BY round(prediction, 6), position)
           AS predicted_rank
FROM newest
