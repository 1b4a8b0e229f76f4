SELECT unnest(if(is_volatility_anomaly, ['topic', 'console', 'alerts'], ['topic', 'console'])) AS sink,
       symbol, window_end_ms, average_price, is_volatility_anomaly
FROM arrival_minutes
