-- Streams are regressed out of both title number and position, which leaves one simple regression.
WITH centred AS (
    SELECT title_indexed, streams, position, title_indexed - avg(title_indexed) OVER () AS t,
           streams - avg(streams) OVER () AS x, position - avg(position) OVER () AS y
    FROM ${feature_vectors}
),
on_streams AS (
    SELECT *, coalesce(sum(t * x) OVER () / nullif(sum(x * x) OVER (), 0), 0) AS t_slope,
           coalesce(sum(y * x) OVER () / nullif(sum(x * x) OVER (), 0), 0) AS y_slope,
           t - t_slope * x AS t_rest, y - y_slope * x AS y_rest
    FROM centred
),
solved AS (
    SELECT *, CASE WHEN sum(t_rest * t_rest) OVER () > 1e-13 * sum(t * t) OVER ()
                   THEN sum(t_rest * y_rest) OVER () / sum(t_rest * t_rest) OVER ()
                   ELSE 0 END AS title_coef,
           y_slope - title_coef * t_slope AS streams_coef
    FROM on_streams
)
SELECT count(*) AS n_rows, title_coef, streams_coef,
       avg(position - title_coef * title_indexed - streams_coef * streams) AS intercept,
       sqrt(avg(pow(y_rest - title_coef * t_rest, 2))) AS rmse,
       1 - rmse * rmse / nullif(avg(y * y), 0) AS r2
FROM solved GROUP BY title_coef, streams_coef
