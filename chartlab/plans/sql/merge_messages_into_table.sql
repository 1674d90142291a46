-- The stored table with the replayed topic upserted into it.
WITH latest AS (
    SELECT * FROM ${message_rows}
    QUALIFY row_number() OVER (PARTITION BY chart_id, id, position ORDER BY msg_offset DESC) = 1
)
SELECT row_seq, msg_offset,
       CASE WHEN row_seq IS NULL THEN 'inserted' WHEN msg_offset IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome,
       chart_id, id, coalesce(m.title, r.title) AS title, coalesce(m.artist, r.artist) AS artist,
       coalesce(m.likes, r.likes) AS likes, coalesce(m.comments, r.comments) AS comments,
       coalesce(m.streams, r.streams) AS streams, position
FROM chart_rows r FULL JOIN latest m USING (chart_id, id, position)
