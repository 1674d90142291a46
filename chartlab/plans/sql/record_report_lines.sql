-- The one-line text report that is written for each stored row.
SELECT row_seq,
       coalesce(title, 'None')
       || ' - Likes: ' || coalesce(likes::TEXT, 'None')
       || ' - Comments: ' || coalesce(comments::TEXT, 'None')
       || ' - Number of streams: ' || coalesce(streams::TEXT, 'None')
       || ' - Position: ' || coalesce(position::TEXT, 'None') AS line
FROM chart_rows
