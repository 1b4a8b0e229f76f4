WITH minutes AS (
    SELECT symbol, (floor(tick_us / 6e7)::BIGINT + 1) * 60000 AS window_end_ms,
           make_timestamp(tick_us)::DATE AS trade_date, avg(price) AS average_price, count(*) AS tick_count,
           min(comparable) AS low, max(comparable) AS high
    FROM accepted_ticks
    GROUP BY ALL
)
SELECT symbol, window_end_ms, average_price,
       coalesce(low IN (0, 'inf'::DOUBLE) OR (low > 0 AND (high - low) / low > 0.02), false) AS is_volatility_anomaly,
       trade_date, tick_count
FROM minutes
