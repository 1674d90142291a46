-- Each video's titles as dated versions.
WITH numbered AS (
    SELECT video_id, title, fetched_at,
           row_number() OVER (PARTITION BY video_id ORDER BY fetched_at, response_id) AS place,
           row_number() OVER (PARTITION BY video_id, title ORDER BY fetched_at, response_id) AS own
    FROM ${video_details} WHERE title IS NOT NULL
)
SELECT video_id, row_number() OVER versions AS version_no, title, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER versions AS valid_to, count(*) AS n_responses
FROM numbered GROUP BY video_id, title, place - own
WINDOW versions AS (PARTITION BY video_id ORDER BY min(place))
