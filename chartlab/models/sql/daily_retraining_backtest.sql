-- Each title's daily errors, had its model been retrained every midnight.
WITH history AS (
    SELECT title, chart_day, streams, position FROM ${training_rows} WHERE seen_at IS NOT NULL
),
points AS (
    SELECT d.title, d.chart_day, streams, position, (d.title, d.chart_day) AS model
    FROM (SELECT DISTINCT title, chart_day FROM history) d
    JOIN history h ON h.title = d.title AND h.chart_day < d.chart_day
),
tested AS (
    SELECT title, chart_day, m.n_rows, t.position,
           m.prediction + m.slope * (t.streams::HUGEINT - m.streams) AS expected
    FROM history t
    JOIN (SELECT DISTINCT ON (model) * FROM ${fitted_points}) m USING (title, chart_day)
)
SELECT title, chart_day, n_rows AS n_train, count(*) AS n_test,
       avg(expected) AS mean_prediction, avg(abs(expected - position)) AS mae
FROM tested GROUP BY title, chart_day, n_rows
