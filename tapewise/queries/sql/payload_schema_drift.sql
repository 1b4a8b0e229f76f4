SELECT field_name, json_type, count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       (field_name IN ('symbol', 'timestamp') AND json_type = 'string')
           OR (field_name IN ('price', 'volume') AND json_type = 'number') AS is_expected
FROM payload_fields
WHERE topic = 'ticks'
GROUP BY field_name, json_type
