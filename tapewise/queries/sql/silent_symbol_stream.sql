SELECT symbol, received_at AS silent_since,
       lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS resumed_at,
       epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM feed_ticks))) - epoch_us(received_at) AS silence_us
FROM (SELECT DISTINCT symbol, received_at FROM feed_ticks WHERE symbol IS NOT NULL)
QUALIFY silence_us > 300000000
