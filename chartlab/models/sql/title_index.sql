-- All titles, numbered from the most frequent down.
SELECT title, count(*) AS n_rows,
       (row_number() OVER (ORDER BY count(*) DESC, title) - 1)::DOUBLE AS title_indexed
FROM chart_rows WHERE title IS NOT NULL GROUP BY title
