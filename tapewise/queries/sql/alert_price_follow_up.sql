WITH alerts AS (
    SELECT symbol, window_end_ms, unnest([1, 5, 15]) AS horizon_minutes, close_price AS alert_price
    FROM event_minutes
    WHERE is_volatility_anomaly
)
SELECT alerts.*, last(price ORDER BY tick_time, tick_id) AS later_price, later_price / alert_price AS price_ratio
FROM alerts
LEFT JOIN tradable_ticks AS ticks ON ticks.symbol = alerts.symbol
    AND tick_us >= window_end_ms * 1000 AND tick_us < (window_end_ms + horizon_minutes * 60000) * 1000
GROUP BY alerts.symbol, window_end_ms, horizon_minutes, alert_price
