SELECT minute.symbol, minute.window_end_ms, minute.total_volume, count(*) AS baseline_minutes,
       sum(earlier.total_volume)::BIGINT AS baseline_volume, minute.is_volatility_anomaly
FROM event_minutes AS minute
JOIN event_minutes AS earlier ON earlier.symbol = minute.symbol
    AND minute.window_end_ms - earlier.window_end_ms BETWEEN 60000 AND 1800000
GROUP BY ALL
HAVING baseline_minutes >= 5 AND minute.total_volume * baseline_minutes > 5 * baseline_volume
