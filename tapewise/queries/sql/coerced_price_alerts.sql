WITH as_sent AS (
    SELECT symbol, arrival_end_ms AS window_end_ms, count(*) FILTER (is_price_coerced) AS coerced_count,
           min(comparable) FILTER (NOT is_price_coerced) AS lo, max(comparable) FILTER (NOT is_price_coerced) AS hi
    FROM accepted_ticks
    GROUP BY ALL
)
SELECT symbol, window_end_ms, tick_count, coerced_count,
       NOT coalesce(lo IN (0, 'inf'::DOUBLE) OR (lo > 0 AND (hi - lo) / lo > 0.02), false) AS is_false_alert
FROM message_minutes
JOIN as_sent USING (symbol, window_end_ms)
WHERE is_volatility_anomaly
