SELECT tick_id, symbol, price, volume, tick_time, received_at, count(*) OVER copies AS copy_count
FROM feed_ticks
WINDOW copies AS (PARTITION BY symbol, price, volume, tick_time)
QUALIFY row_number() OVER (copies ORDER BY received_at, tick_id) = 1
