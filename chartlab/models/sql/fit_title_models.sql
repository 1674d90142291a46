-- Every title's line of position on streams, from the stored model table.
SELECT DISTINCT ON (title) title, n_rows, slope, intercept, r2 FROM ${scored_rows}
