-- The outages in each chart's polling.
WITH polls AS (
    SELECT DISTINCT poll_id, chart_id, polled_at, coalesce(len(items), 0) > 0 AS succeeded
    FROM playlist_responses
),
gaps AS (
    SELECT chart_id, poll_id,
           lag(polled_at) OVER (PARTITION BY chart_id ORDER BY polled_at, poll_id) AS gap_start,
           polled_at AS gap_end
    FROM polls WHERE succeeded
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 3300000000 - 1 AS n_missed,
       (SELECT count(*) FROM polls p
        WHERE p.chart_id = gaps.chart_id AND NOT succeeded
          AND polled_at > gap_start AND polled_at < gap_end) AS n_failed
FROM gaps WHERE gap_end >= gap_start + INTERVAL 110 MINUTES
