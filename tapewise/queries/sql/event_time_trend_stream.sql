WITH kept AS (SELECT * FROM tradable_ticks WHERE abs(received_us - tick_us) <= 60000000)
SELECT symbol, event_end_ms AS window_end_ms, avg(price) AS average_price,
       (max(price) - min(price)) / min(price) > 0.02 AS is_volatility_anomaly, count(*) AS tick_count
FROM kept
WHERE (event_end_ms + 120000) * 1000 <= (SELECT max(tick_us) FROM kept)
GROUP BY ALL
