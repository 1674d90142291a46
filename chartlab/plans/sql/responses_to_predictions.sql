-- Prediction documents from the saved responses, by way of messages and the pruned table.
WITH bids AS (
    SELECT * REPLACE (replace(title, ',', '-') AS title, replace(artist, ',', '-') AS artist),
           date_trunc('second', polled_at) AS seen_at,
           row_number() OVER (ORDER BY polled_at, poll_id, position) AS seq
    FROM ${resolved_entries} WHERE reason IS NULL
),
points AS (
    SELECT *, title AS model FROM ${bids_with_holders}
    WHERE title = final_holder AND seq >= final_seq
)
SELECT title, n_rows, position, prediction, artist, likes, streams,
       strftime(seen_at, '%Y-%m-%d %H:%M:%S') AS datetime
FROM ${fitted_points}
QUALIFY row_number() OVER (PARTITION BY title ORDER BY seq) = 1
