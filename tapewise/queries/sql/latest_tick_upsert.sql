SELECT symbol, price, volume, tick_time
FROM accepted_ticks
WHERE isfinite(price) AND price > 0 AND tick_us - epoch_us(arrived_at) <= 60000000
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY tick_us DESC, arrived_at DESC, partition_id DESC, msg_offset DESC
) = 1
