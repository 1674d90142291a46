-- Every reign of a title over a chart position: the history that pruning erases.
WITH bids AS ${competing_rows}
SELECT chart_id, position, row_number() OVER reigns AS reign_no, holder AS title,
       lag(holder) OVER reigns AS previous_title, takeover_seq, takeover_at AS started_at,
       lead(takeover_at) OVER reigns AS ended_at,
       count(*) FILTER (j.title = holder) AS n_kept,
       count(*) FILTER (j.title <> holder) AS n_refused
FROM ${bids_with_holders} j
GROUP BY chart_id, position, holder, takeover_seq, takeover_at
WINDOW reigns AS (PARTITION BY chart_id, position ORDER BY takeover_seq)
