SELECT window_minutes, symbol,
       (floor(tick_us / (window_minutes * 6e7))::BIGINT + 1) * window_minutes * 60000 AS window_end_ms,
       count(*) AS tick_count, min(price) AS min_price, max(price) AS max_price, avg(price) AS average_price,
       (max(price) - min(price)) / min(price) > 0.02 AS is_volatility_anomaly
FROM (SELECT *, unnest([5, 60, 1440]) AS window_minutes FROM tradable_ticks)
GROUP BY ALL
