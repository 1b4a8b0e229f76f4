SELECT symbol, event_end_ms AS window_end_ms, avg(price) AS average_price,
       (max(price) - min(price)) / min(price) > 0.02 AS is_volatility_anomaly, count(*) AS tick_count
FROM (
    SELECT DISTINCT symbol, price, volume, tick_time, event_end_ms
    FROM tradable_ticks
    WHERE abs(received_us - tick_us) <= 600000000
)
GROUP BY ALL
