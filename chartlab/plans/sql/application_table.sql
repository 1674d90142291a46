-- The stored table, pruned once, with the topic ingested on top of it.
WITH adopted AS MATERIALIZED (
    SELECT 'stored' AS origin, row_seq AS own_seq, *
    FROM ${timed_rows} WHERE row_seq IN (SELECT row_seq FROM ${prune_chart_table})
),
arrivals AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY origin = 'stream', own_seq) AS seq
    FROM (SELECT * FROM adopted
          UNION ALL BY NAME
          SELECT 'stream' AS origin, seq AS own_seq, * EXCLUDE (seq) FROM ${message_rows})
),
outcomes AS (
    WITH bids AS (SELECT * FROM arrivals WHERE seen_at IS NOT NULL)
    SELECT chart_id, position, final_holder, final_seq, min(takeover_seq) < final_seq AS ousted
    FROM ${bids_with_holders} GROUP BY chart_id, position, final_holder, final_seq
)
SELECT arrivals.* FROM arrivals LEFT JOIN outcomes USING (chart_id, position)
WHERE final_holder IS NULL OR (title = final_holder AND (NOT ousted OR seq >= final_seq))
