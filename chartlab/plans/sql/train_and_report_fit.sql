-- The number, line and R-squared of each title of the CSV chart files.
WITH numbers AS (
    SELECT title, (row_number() OVER (ORDER BY count(*) DESC, title) - 1)::DOUBLE AS title_indexed
    FROM ${import_chart_csv} WHERE title IS NOT NULL GROUP BY title
)
SELECT DISTINCT ON (title) title, title_indexed, n_rows, slope, intercept, r2
FROM ${scored_csv_lines} JOIN numbers USING (title)
