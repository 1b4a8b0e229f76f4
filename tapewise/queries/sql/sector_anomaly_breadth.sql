SELECT sector_id, window_end_ms, count(*) AS active_symbols,
       count(*) FILTER (is_volatility_anomaly) AS anomalous_symbols,
       count(*) FILTER (close_price > open_price) AS rising_symbols,
       count(*) FILTER (close_price < open_price) AS falling_symbols,
       (sum(active_symbols) OVER market)::BIGINT AS market_active,
       (sum(anomalous_symbols) OVER market)::BIGINT AS market_anomalous
FROM event_minutes
JOIN instruments USING (symbol)
GROUP BY sector_id, window_end_ms
WINDOW market AS (PARTITION BY window_end_ms)
QUALIFY sector_id IS NOT NULL
