SELECT *, epoch_us(received_at) AS received_us, epoch_us(tick_time) AS tick_us,
       (floor(received_us / 6e7)::BIGINT + 1) * 60000 AS arrival_end_ms,
       (floor(tick_us / 6e7)::BIGINT + 1) * 60000 AS event_end_ms
FROM feed_ticks
WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
