-- The records that were lost, doubled or never expected on the way to the topic.
WITH expected AS (
    SELECT chart_id, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS date_time, position, title,
           count(*) AS n
    FROM ${resolved_entries} WHERE reason IS NULL GROUP BY ALL
),
received AS (
    SELECT chart_id, date_time, position, title, count(*) AS n
    FROM ${good_messages} WHERE date_time IS NOT NULL GROUP BY ALL
)
SELECT chart_id, date_time, position, title,
       coalesce(expected.n, 0) AS n_expected, coalesce(received.n, 0) AS n_received,
       CASE WHEN n_received < n_expected THEN 'lost' WHEN n_expected = 0 THEN 'unexpected'
            ELSE 'doubled' END AS status
FROM expected FULL JOIN received USING (chart_id, date_time, position, title)
WHERE expected.n IS DISTINCT FROM received.n
