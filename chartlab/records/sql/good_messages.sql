-- The records of the good messages, as they were sent.
SELECT * REPLACE (try_cast(position AS INTEGER) AS position)
FROM ${message_fields} WHERE unusable IS NULL
