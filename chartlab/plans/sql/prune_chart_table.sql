-- The stored table pruned in one pass, with the whole history of each position's holder.
SELECT r.* FROM chart_rows r LEFT JOIN ${slot_holders} h USING (chart_id, position)
WHERE r.position IS NOT NULL AND r.title = coalesce(h.title, r.title)
