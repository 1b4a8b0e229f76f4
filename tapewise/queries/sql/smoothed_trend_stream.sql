SELECT symbol, window_end_ms, average_price, lag(average_price) OVER series AS previous_average,
       list_reduce(list(average_price) OVER series, lambda smoothed, mean: 0.2 * mean + 0.8 * smoothed) AS smoothed_price
FROM arrival_minutes
WINDOW series AS (PARTITION BY symbol ORDER BY window_end_ms)
