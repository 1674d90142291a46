-- Dated rows that put a title on a real chart position.
SELECT * FROM ${timed_rows}
WHERE seen_at IS NOT NULL AND title IS NOT NULL AND position BETWEEN 1 AND 100
