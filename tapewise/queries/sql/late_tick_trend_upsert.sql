SELECT symbol, event_end_ms AS window_end_ms, avg(price) AS average_price,
       (max(price) - min(price)) / min(price) > 0.02 AS is_volatility_anomaly, count(*) AS tick_count,
       count(*) FILTER (received_us >= event_end_ms * 1000) AS late_count,
       avg(price) FILTER (received_us < event_end_ms * 1000) AS on_time_average
FROM tradable_ticks
GROUP BY ALL
