-- Good messages as the chart table holds them.
SELECT * REPLACE (replace(title, ',', '-') AS title, replace(artist, ',', '-') AS artist,
                  strftime(msg_time, '%Y-%m-%d %H:%M:%S') AS date_time),
       msg_offset AS seq, date_trunc('second', msg_time) AS seen_at
FROM ${good_messages}
