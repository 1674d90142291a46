-- The tracked charts and their current names.
WITH snippets AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.items[0].snippet') END AS snippet
    FROM playlist_headers
),
described AS (
    SELECT *, list_transform(['title', 'description', 'channelTitle'], lambda member:
                  CASE WHEN json_type(snippet, member) = 'VARCHAR'
                       THEN snippet ->> member END) AS texts
    FROM snippets
),
charts AS (
    SELECT chart_id,
           last(texts ORDER BY fetched_at, poll_id) FILTER (texts[1] IS NOT NULL) AS latest,
           max(fetched_at) FILTER (texts[1] IS NOT NULL) AS as_of, count(*) AS n_headers,
           count(texts[1]) AS n_usable, count(DISTINCT texts[1]) AS n_names
    FROM described GROUP BY chart_id
)
SELECT chart_id, latest[1] AS name, latest[2] AS description, latest[3] AS channel,
       as_of, n_headers, n_usable, n_names
FROM charts
