WITH keys AS (
    SELECT partition_id, (floor(epoch_us(arrived_at) / 6e7)::BIGINT + 1) * 60000 AS window_end_ms, msg_key,
           count(*) AS messages, count(msg_key) AS keyed, coalesce(sum(octet_length(msg_value)), 0) AS bytes
    FROM tick_messages
    GROUP BY ALL
)
SELECT partition_id, window_end_ms, sum(messages)::BIGINT AS message_count, sum(bytes)::BIGINT AS payload_bytes,
       message_count / sum(message_count) OVER (PARTITION BY window_end_ms) AS load_share,
       first(msg_key ORDER BY keyed DESC, msg_key) AS top_key, max(keyed) AS top_key_count
FROM keys
GROUP BY partition_id, window_end_ms
