-- The rows that compete for their slot.
SELECT *, row_seq AS seq FROM ${timed_rows}
WHERE seen_at IS NOT NULL AND title IS NOT NULL AND position IS NOT NULL
