SELECT topic, partition_id, msg_offset, arrived_at, entry.key AS field_name,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       coalesce(entry.value ->> '$', 'null') AS text
FROM payload_objects, json_each(object) AS entry
QUALIFY row_number() OVER (PARTITION BY topic, partition_id, msg_offset, entry.key ORDER BY entry.id DESC) = 1
