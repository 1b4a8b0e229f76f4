WITH trends AS (
    SELECT partition_id, msg_offset, arrived_at,
           max(text) FILTER (field_name = 'symbol' AND json_type = 'string') AS symbol,
           max(try_cast(text AS BIGINT)) FILTER (
               field_name = 'windowEndTimestamp' AND json_type = 'number' AND regexp_full_match(text, '-?\d+')
           ) AS window_end_ms,
           max(try_cast(text AS DOUBLE)) FILTER (
               field_name = 'averagePrice' AND (json_type = 'number' OR text IN ('NaN', 'Infinity', '-Infinity'))
           ) AS mean,
           max(text = 'true') FILTER (field_name = 'isVolatilityAnomaly' AND json_type = 'boolean') AS flag
    FROM payload_fields
    WHERE topic = 'trends'
    GROUP BY ALL
)
SELECT symbol, window_end_ms, last(mean ORDER BY arrived_at, partition_id, msg_offset) AS average_price,
       last(flag ORDER BY arrived_at, partition_id, msg_offset) AS is_volatility_anomaly,
       count(*) AS message_count, min(arrived_at) AS first_arrival
FROM trends
WHERE symbol IS NOT NULL AND window_end_ms IS NOT NULL AND mean IS NOT NULL AND flag IS NOT NULL
GROUP BY ALL
