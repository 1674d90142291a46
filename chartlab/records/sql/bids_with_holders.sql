-- Each row of the enclosing statement's `bids` with the takeover in force after it (holder,
-- takeover_at, takeover_seq) and the slot's last one (final_holder, final_seq).
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY chart_id, position ORDER BY seq) AS step FROM bids
),
walk AS (
    SELECT chart_id, position, step, {'title': title, 'at': seen_at, 'seq': seq} AS reign
    FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.chart_id, n.position, n.step,
           CASE WHEN n.title <> w.reign.title AND n.seen_at > w.reign.at
                THEN {'title': n.title, 'at': n.seen_at, 'seq': n.seq} ELSE w.reign END
    FROM walk w
    JOIN numbered n ON n.chart_id = w.chart_id AND n.position = w.position AND n.step = w.step + 1
)
SELECT numbered.*, reign.title AS holder, reign.at AS takeover_at, reign.seq AS takeover_seq,
       arg_max(reign.title, step) OVER slot AS final_holder, max(reign.seq) OVER slot AS final_seq
FROM numbered JOIN walk USING (chart_id, position, step)
WINDOW slot AS (PARTITION BY chart_id, position)
