-- Every good record as it came, and whether it survives in the chart table.
SELECT msg_offset, chart_id, id, date_time, title, artist, likes, comments, streams, position,
       msg_offset IN (SELECT msg_offset FROM ${ingest_and_prune_stream}) AS in_table
FROM ${good_messages}
