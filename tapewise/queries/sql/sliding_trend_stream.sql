SELECT symbol, arrival_end_ms + later * 60000 AS window_end_ms, avg(price) AS average_price,
       (max(price) - min(price)) / min(price) > 0.02 AS is_volatility_anomaly, count(*) AS tick_count
FROM (SELECT *, unnest(range(5)) AS later FROM priced_ticks)
GROUP BY ALL
