WITH entries AS (
    SELECT topic, arrived_at, unnest(json_keys(body)) AS field, unnest(json_type(body, '$.*')) AS kind
    FROM $all_messages
)
SELECT topic, field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    list_contains(fields, field) AS declared
FROM entries JOIN $record_fields USING (topic)
GROUP BY ALL
