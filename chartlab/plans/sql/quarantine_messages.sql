-- Every message that ingest cannot take, with its reason.
SELECT msg_offset, chart_id,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'not_object'
            WHEN missing IS NOT NULL THEN 'missing_field'
            ELSE 'bad_field' END AS reason,
       CASE WHEN is_object THEN coalesce(missing, unusable) END AS field_name,
       coalesce(octet_length(value), 0) AS n_bytes
FROM ${message_fields} WHERE unusable IS NOT NULL
