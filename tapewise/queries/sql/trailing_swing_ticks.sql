WITH swings AS (
    SELECT DISTINCT symbol, tick_time, event_end_ms AS window_end_ms,
           min(price) OVER recent AS low, max(price) OVER recent AS high
    FROM tradable_ticks
    WINDOW recent AS (PARTITION BY symbol ORDER BY tick_us RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
)
SELECT symbol, tick_time, low AS low_price, high AS high_price, (high - low) / low AS volatility,
       NOT is_volatility_anomaly AS missed_by_minute
FROM swings
JOIN event_minutes USING (symbol, window_end_ms)
WHERE (high - low) / low > 0.02
