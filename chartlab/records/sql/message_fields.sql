-- Every message with its converted fields and the first member that is missing or unusable.
WITH documents AS (
    SELECT *, try(decode(value)) AS text,
           CASE WHEN json_valid(text)
                THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM topic_messages
),
members AS (
    SELECT *,
           list_transform(['id', 'likes', 'comments', 'streams', 'position'], lambda name:
               CASE WHEN regexp_full_match(doc ->> name, '[0-9]+')
                    THEN try_cast(doc ->> name AS BIGINT) END) AS numbers,
           list_transform(['dateTime', 'title', 'artist'], lambda name:
               CASE WHEN json_type(doc, name) = 'VARCHAR' THEN doc ->> name END) AS texts,
           list_filter(['id', 'title', 'artist', 'likes', 'comments', 'streams', 'position'],
               lambda name: (doc ->> name) IS NULL)[1] AS missing
    FROM documents
)
SELECT msg_offset, chart_id, msg_time, value, doc IS NOT NULL AS is_object, missing,
       numbers[1] AS id, texts[1] AS date_time, texts[2] AS title, texts[3] AS artist,
       numbers[2] AS likes, numbers[3] AS comments, numbers[4] AS streams, numbers[5] AS position,
       CASE WHEN id IS NULL THEN 'id' WHEN title IS NULL THEN 'title'
            WHEN artist IS NULL THEN 'artist' WHEN likes IS NULL THEN 'likes'
            WHEN comments IS NULL THEN 'comments' WHEN streams IS NULL THEN 'streams'
            WHEN try_cast(position AS INTEGER) IS NULL THEN 'position' END AS unusable,
       CASE WHEN regexp_full_match(date_time, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
             AND NOT starts_with(date_time, '0000')
            THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS sent_at
FROM members
