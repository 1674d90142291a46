-- Each title's errors on its latest rows, which its model has not seen.
WITH sides AS (
    SELECT title, streams, position,
           row_number() OVER (PARTITION BY title ORDER BY seen_at DESC, row_seq DESC)
               <= count(*) OVER (PARTITION BY title) // 5 AS is_test
    FROM ${training_rows} WHERE seen_at IS NOT NULL
),
points AS (SELECT *, title AS model FROM sides WHERE NOT is_test),
errors AS (
    SELECT title, m.n_rows, t.position - (m.position - m.dy) AS baseline_miss,
           m.prediction + m.slope * (t.streams::HUGEINT - m.streams) - t.position AS miss
    FROM sides t JOIN (SELECT DISTINCT ON (model) * FROM ${fitted_points}) m USING (title)
    WHERE t.is_test
)
SELECT title, n_rows AS n_train, count(*) AS n_test, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae, sqrt(avg(baseline_miss * baseline_miss)) AS baseline_rmse
FROM errors GROUP BY title, n_rows
