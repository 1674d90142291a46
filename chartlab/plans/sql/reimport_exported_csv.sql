-- The stored rows as a reader of the exported CSV files gets them.
SELECT chart_id, id, nullif(date_time, '') AS date_time, nullif(title, '') AS title,
       nullif(artist, '') AS artist, likes, comments, streams, position
FROM chart_rows
