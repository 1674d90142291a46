-- Every training row with the position that its title's stored model predicts.
SELECT row_seq, chart_id, title, streams, position, prediction FROM ${scored_rows}
