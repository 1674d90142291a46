-- One prediction document per title of the CSV chart files.
SELECT title, position, prediction, artist, likes, streams, date_time AS datetime
FROM ${scored_csv_lines}
QUALIFY row_number() OVER (PARTITION BY title ORDER BY line_id) = 1
