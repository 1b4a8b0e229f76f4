WITH ticks AS (
    SELECT DISTINCT tick_id, symbol, event_end_ms AS window_end_ms, price FROM tradable_ticks
), medians AS (
    SELECT symbol, window_end_ms, list_sort(list(price))[(count(*) + 1) // 2] AS median_price FROM ticks GROUP BY ALL
)
SELECT tick_id, symbol, window_end_ms, price, median_price
FROM ticks
JOIN medians USING (symbol, window_end_ms)
WHERE abs(price - median_price) / median_price > 0.02
