SELECT (floor(epoch_us(arrived_at) / 36e8)::BIGINT + 1) * 3600000 AS hour_end_ms, msg_key,
       (sum(count(*)) OVER (PARTITION BY hour_end_ms))::BIGINT AS hour_messages, count(*) AS estimated_count
FROM tick_messages
WHERE msg_key IS NOT NULL
GROUP BY hour_end_ms, msg_key
QUALIFY estimated_count * 100 >= hour_messages
