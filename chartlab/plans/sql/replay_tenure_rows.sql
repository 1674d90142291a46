-- The stored table as pruning after every record would have left it.
WITH bids AS ${competing_rows}
SELECT row_seq, chart_id, id, date_time, title, artist, likes, comments, streams, position
FROM ${bids_with_holders} WHERE title = final_holder AND seq >= final_seq
