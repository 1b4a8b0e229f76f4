SELECT symbol, event_end_ms AS window_end_ms, count(*) AS tick_count, avg(price) AS average_price,
       first(price ORDER BY tick_time, tick_id) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY tick_time, tick_id) AS close_price,
       sum(greatest(volume, 0))::BIGINT AS total_volume, sum(price * greatest(volume, 0)) AS turnover,
       (high_price - low_price) / low_price AS volatility, volatility > 0.02 AS is_volatility_anomaly
FROM tradable_ticks
GROUP BY symbol, event_end_ms
