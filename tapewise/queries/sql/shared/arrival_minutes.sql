SELECT symbol, arrival_end_ms AS window_end_ms, avg(price) AS average_price,
       (max(price) - min(price)) / min(price) AS volatility, volatility > 0.02 AS is_volatility_anomaly
FROM priced_ticks
GROUP BY symbol, arrival_end_ms
