-- The title that holds each chart position, and whether the newest row says otherwise.
WITH bids AS ${competing_rows}
SELECT chart_id, position, final_holder AS title, max(takeover_at) AS takeover_at,
       final_seq AS takeover_seq, last(j.title ORDER BY seen_at, seq) AS newest_title,
       newest_title <> final_holder AS is_stale
FROM ${bids_with_holders} j GROUP BY chart_id, position, final_holder, final_seq
