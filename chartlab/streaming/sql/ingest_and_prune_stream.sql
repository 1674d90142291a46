-- The chart table after ingesting the topic, with one title at every position.
WITH bids AS ${message_rows}
SELECT msg_offset, chart_id, id, date_time, title, artist, likes, comments, streams, position
FROM ${bids_with_holders} WHERE title = final_holder AND seq >= final_seq
