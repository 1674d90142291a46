-- The fields and types that each chart's good messages hold, at any depth of objects.
WITH RECURSIVE members(chart_id, msg_offset, path, value) AS (
    SELECT chart_id, msg_offset, NULL::TEXT, decode(value)::JSON FROM ${good_messages}
    UNION ALL
    SELECT chart_id, msg_offset, concat_ws('.', parent.path, member.key), member.value
    FROM members AS parent, json_each(parent.value) AS member
    WHERE json_type(parent.value) = 'OBJECT'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY msg_offset, parent.path, member.key)
)
SELECT chart_id, path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
       count(DISTINCT msg_offset) AS n_documents,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT value ->> '$') FILTER (json_type(value) = 'VARCHAR') AS n_texts
FROM members WHERE path IS NOT NULL
GROUP BY ALL
