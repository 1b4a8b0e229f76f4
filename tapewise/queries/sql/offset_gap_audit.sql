SELECT topic, partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count,
       lag(arrived_at) OVER log AS arrived_before, arrived_at AS arrived_after
FROM (
    SELECT 'ticks' AS topic, partition_id, msg_offset, arrived_at FROM tick_messages
    UNION ALL
    SELECT 'trends', partition_id, msg_offset, arrived_at FROM trend_messages
)
WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing_count > 0
