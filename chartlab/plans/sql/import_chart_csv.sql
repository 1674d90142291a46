-- Every line of the CSV chart files, typed if it was accepted.
WITH cut AS (
    SELECT line_id, file_id, line,
           regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*"|[^,"][^,]*|)') AS pieces
    FROM chart_csv_lines WHERE line_no <> 1
),
unquoted AS (
    SELECT *, len(pieces) = 8 AND array_to_string(pieces, '') = ',' || line AS accepted,
           list_transform(pieces, lambda piece: nullif(
               CASE WHEN piece[2] = '"' THEN replace(piece[3:-2], '""', '"') ELSE piece[2:] END,
               '')) AS texts
    FROM cut
),
typed AS (
    SELECT *, CASE WHEN accepted THEN texts END AS t,
           list_transform(CASE WHEN accepted THEN texts END, lambda text:
               CASE WHEN regexp_full_match(text, '[+-]?[0-9]+')
                    THEN try_cast(text AS BIGINT) END) AS n
    FROM unquoted
)
SELECT line_id, file_id, accepted, n[1] AS id, t[2] AS date_time, t[3] AS title, t[4] AS artist,
       n[5] AS likes, n[6] AS comments, n[7] AS streams, try_cast(n[8] AS INTEGER) AS position
FROM typed
