-- All artists ranked by chart presence, with their streams and engagement.
WITH titles AS (
    SELECT artist, title, count(*) AS n, count(*) FILTER (position BETWEEN 1 AND 10) AS n_top,
           last([streams, likes, comments] ORDER BY row_seq)
               FILTER (list_count([streams, likes, comments]) = 3) AS counters
    FROM chart_rows WHERE artist IS NOT NULL AND title IS NOT NULL GROUP BY artist, title
)
SELECT artist, rank() OVER (ORDER BY sum(n_top) DESC) AS artist_rank, sum(n)::BIGINT AS n_rows,
       sum(n_top)::BIGINT AS n_top_ten, count(*) AS n_titles,
       first(title ORDER BY n DESC, title) AS top_title,
       try_cast(sum(counters[1]) AS BIGINT) AS streams,
       try_cast(sum(counters[2]) AS BIGINT) AS likes,
       try_cast(sum(counters[3]) AS BIGINT) AS comments,
       (likes::DOUBLE + comments) / nullif(streams, 0) AS engagement
FROM titles GROUP BY artist
