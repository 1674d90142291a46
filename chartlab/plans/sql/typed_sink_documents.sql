-- Raw records in the document sink's declared fields, with the values beyond 32 bits named.
SELECT msg_offset, id, sent_at AS datetime, title, artist, likes, comments, streams, position,
       concat_ws(',', CASE WHEN id > 2147483647 THEN 'id' END,
                      CASE WHEN likes > 2147483647 THEN 'likes' END,
                      CASE WHEN comments > 2147483647 THEN 'comments' END,
                      CASE WHEN streams > 2147483647 THEN 'streams' END,
                      CASE WHEN position > 2147483647 THEN 'position' END) AS beyond_int
FROM ${message_fields} WHERE is_object
