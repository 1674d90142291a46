-- The holder of every chart position, kept up to date as rows stream in.
WITH bids AS ${competing_rows}
SELECT chart_id, position, final_holder AS title, max(takeover_at) AS takeover_at,
       final_seq AS takeover_seq, count(*) FILTER (seq = takeover_seq) AS n_takeovers,
       count(*) FILTER (title <> holder) AS n_refused
FROM ${bids_with_holders} GROUP BY chart_id, position, final_holder, final_seq
