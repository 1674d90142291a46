-- The records of bad messages, completed from the last good message with their title.
SELECT bad.msg_offset, bad.chart_id, donor.msg_offset AS donor_offset,
       bad.id, bad.date_time, bad.title,
       coalesce(bad.artist, donor.artist) AS artist,
       coalesce(bad.likes, donor.likes) AS likes,
       coalesce(bad.comments, donor.comments) AS comments,
       coalesce(bad.streams, donor.streams) AS streams,
       bad.position
FROM ${message_fields} bad
ASOF JOIN ${good_messages} donor ON bad.title = donor.title AND bad.msg_offset > donor.msg_offset
WHERE bad.unusable IS NOT NULL AND bad.id IS NOT NULL AND bad.position <= 2147483647
