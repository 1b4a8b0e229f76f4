WITH so_far AS (
    SELECT symbol, arrival_end_ms AS window_end_ms, tick_id, received_at AS alerted_at,
           min(price) OVER minute AS low_price, max(price) OVER minute AS high_price
    FROM priced_ticks
    WINDOW minute AS (PARTITION BY symbol, arrival_end_ms ORDER BY received_at, tick_id)
)
SELECT *
FROM so_far
WHERE (high_price - low_price) / low_price > 0.02
QUALIFY row_number() OVER (PARTITION BY symbol, window_end_ms ORDER BY alerted_at, tick_id) = 1
