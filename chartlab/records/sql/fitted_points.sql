-- Each row of the enclosing statement's `points` with the least-squares line of its `model`.
WITH shifted AS (
    SELECT *, (streams::HUGEINT - min(streams) OVER (PARTITION BY model))::DOUBLE AS x FROM points
),
centred AS (
    SELECT *, x - avg(x) OVER own AS dx, position - avg(position) OVER own AS dy
    FROM shifted WINDOW own AS (PARTITION BY model)
),
sloped AS (
    SELECT *, coalesce(sum(dx * dy) OVER own / nullif(sum(dx * dx) OVER own, 0), 0) AS slope
    FROM centred WINDOW own AS (PARTITION BY model)
)
SELECT *, count(*) OVER own AS n_rows,
       avg(position) OVER own - slope * avg(streams) OVER own AS intercept,
       avg(position) OVER own + slope * dx AS prediction,
       1 - sum(pow(dy - slope * dx, 2)) OVER own / nullif(sum(dy * dy) OVER own, 0) AS r2
FROM sloped WINDOW own AS (PARTITION BY model)
