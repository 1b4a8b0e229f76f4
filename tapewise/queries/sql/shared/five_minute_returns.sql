WITH closes AS (
    SELECT symbol, floor(tick_us / 3e8)::BIGINT AS slot, last(price ORDER BY tick_time, tick_id) AS price
    FROM tradable_ticks
    GROUP BY ALL
)
SELECT later.symbol, sector_id, later.slot, later.price / earlier.price - 1 AS change
FROM closes AS later
JOIN closes AS earlier ON earlier.symbol = later.symbol AND earlier.slot = later.slot - 1
JOIN instruments ON instruments.symbol = later.symbol
