-- Each arriving record with the position predicted by the models of the stored table.
SELECT msg_offset, m.chart_id, title, m.streams, m.position,
       known.prediction + known.slope * (m.streams::HUGEINT - known.streams) AS prediction
FROM ${message_rows} m
LEFT JOIN (SELECT DISTINCT ON (title) * FROM ${scored_rows}) known USING (title)
