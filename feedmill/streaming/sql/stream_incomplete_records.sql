SELECT * FROM (
    SELECT topic, partition_no, msg_offset,
        array_to_string([name FOR name IN fields IF (body ->> name) IS NULL], ',') AS absent_fields,
        array_to_string([
            name FOR name IN int_fields
            IF (body ->> name) IS NOT NULL
                AND TRY_CAST(regexp_extract(json_extract(body, name), '^-?\d+$') AS INTEGER) IS NULL
        ], ',') AS mistyped_fields
    FROM $all_messages JOIN $record_fields USING (topic)
    WHERE body IS NOT NULL
)
WHERE absent_fields <> '' OR mistyped_fields <> ''
