-- The training set: title number and streams as features, position as label.
SELECT row_seq, date_time, title, artist, likes, streams, title_indexed,
       [title_indexed, streams::DOUBLE] AS features, position
FROM ${training_rows} r JOIN ${title_index} i USING (title)
