-- The CSV record that is written for each stored row.
SELECT row_seq, chart_id,
       array_to_string(list_transform(
           [id::TEXT, date_time, title, artist, likes::TEXT, comments::TEXT, streams::TEXT,
            position::TEXT],
           lambda field: CASE WHEN regexp_matches(field, '[,"\r\n]')
                              THEN '"' || replace(field, '"', '""') || '"'
                              ELSE coalesce(field, '') END), ',') AS line
FROM chart_rows
