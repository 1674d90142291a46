-- What the standing producer published and quarantined for each poll.
SELECT p.poll_id, p.chart_id, p.polled_at,
       count(e.position) - count(e.reason) AS n_published, count(e.reason) AS n_quarantined
FROM (SELECT DISTINCT poll_id, chart_id, polled_at FROM playlist_responses) p
LEFT JOIN ${resolved_entries} e ON e.poll_id = p.poll_id
GROUP BY ALL
