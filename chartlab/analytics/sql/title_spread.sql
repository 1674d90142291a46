-- The order in which charts picked up each title, and how long each took.
WITH debuts AS (
    SELECT title, chart_id, seen_at AS first_seen_at, position AS entry_position
    FROM ${charted_rows}
    QUALIFY row_number() OVER (PARTITION BY title, chart_id ORDER BY seen_at, row_seq) = 1
)
SELECT *, row_number() OVER arrivals AS arrival_no,
       first(chart_id) OVER arrivals AS origin_chart_id,
       date_diff('second', first(first_seen_at) OVER arrivals, first_seen_at) AS lag_seconds
FROM debuts
WINDOW arrivals AS (PARTITION BY title ORDER BY first_seen_at, chart_id)
QUALIFY count(*) OVER (PARTITION BY title) >= 2
