-- The clock-based ids that were given to more than one record.
SELECT id, count(DISTINCT (chart_id, position, title)) AS n_records,
       count(DISTINCT chart_id) AS n_charts, count(*) AS n_rows,
       min(row_seq) AS first_seq, max(row_seq) AS last_seq
FROM chart_rows WHERE id IS NOT NULL GROUP BY id HAVING n_records >= 2
