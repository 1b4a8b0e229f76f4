SELECT symbol, arrival_end_ms AS window_end_ms, avg(price) AS average_price, count(*) AS tick_count,
       min(comparable) AS low, max(comparable) AS high,
       coalesce(low IN (0, 'inf'::DOUBLE) OR (low > 0 AND (high - low) / low > 0.02), false) AS is_volatility_anomaly
FROM accepted_ticks
GROUP BY symbol, arrival_end_ms
