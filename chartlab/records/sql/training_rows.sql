-- The rows from which a title's model can learn.
SELECT * FROM ${timed_rows}
WHERE title IS NOT NULL AND streams IS NOT NULL AND position IS NOT NULL
