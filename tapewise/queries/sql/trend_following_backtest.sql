WITH fills AS (
    SELECT s.symbol, window_end_ms, direction, min(tick_time) AS at_time, first(price ORDER BY tick_time, tick_id) AS price
    FROM crossings s JOIN tradable_ticks t ON s.symbol = t.symbol AND epoch_us(tick_time) >= window_end_ms * 1000
    GROUP BY ALL
), finals AS (
    SELECT symbol, max(tick_time) AS at_time, last(price ORDER BY tick_time, tick_id) AS price
    FROM tradable_ticks
    GROUP BY symbol
), trades AS (
    SELECT buy.symbol, buy.window_end_ms AS signal_end_ms, buy.at_time AS entry_time, buy.price AS entry_price,
           coalesce(sale.at_time, finals.at_time) AS exit_time, coalesce(sale.price, finals.price) AS exit_price,
           sale.price IS NULL AS is_open
    FROM (FROM fills WHERE direction = 'up') buy
    ASOF LEFT JOIN (FROM fills WHERE direction = 'down') sale
        ON buy.symbol = sale.symbol AND buy.window_end_ms < sale.window_end_ms
    JOIN finals ON buy.symbol = finals.symbol
)
SELECT *, product(exit_price / entry_price) OVER (PARTITION BY symbol ORDER BY signal_end_ms) AS equity FROM trades
