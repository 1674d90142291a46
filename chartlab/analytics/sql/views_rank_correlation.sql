-- How closely each poll's order follows its videos' view counts.
WITH places AS (
    SELECT poll_id, chart_id, streams,
           row_number() OVER (PARTITION BY poll_id ORDER BY position) AS x,
           row_number() OVER (PARTITION BY poll_id ORDER BY streams DESC) AS place
    FROM ${resolved_entries} WHERE streams IS NOT NULL
)
SELECT poll_id, chart_id, count(*) AS n_entries,
       CASE WHEN min(streams) < max(streams) THEN corr(x, y) END AS rho
FROM (SELECT *, avg(place) OVER (PARTITION BY poll_id, streams) AS y FROM places)
GROUP BY poll_id, chart_id
