-- Each video response's first element, with typed counters next to the raw ones.
WITH typed AS (
    SELECT *, list_transform([raw.viewCount, raw.likeCount, raw.commentCount], lambda text:
                  CASE WHEN regexp_full_match(text, '[0-9]+')
                       THEN try_cast(text AS BIGINT) END) AS n
    FROM (SELECT *, items[1].snippet.title AS title, items[1].statistics AS raw
          FROM video_responses)
)
SELECT response_id, poll_id, video_id, fetched_at, coalesce(len(items), 0) > 0 AS found, title,
       string_split(title, ' - ')[1] AS artist,
       n[1] AS streams, n[2] AS likes, n[3] AS comments, raw
FROM typed
