WITH arrival AS (
    SELECT symbol, arrival_end_ms AS window_end_ms, count(*) AS ticks, avg(price) AS mean,
           (max(price) - min(price)) / min(price) > 0.02 AS flag
    FROM tradable_ticks
    GROUP BY ALL
)
SELECT symbol, window_end_ms, coalesce(ticks, 0) AS arrival_count, coalesce(tick_count, 0) AS event_count,
       mean AS arrival_average, average_price AS event_average,
       coalesce(flag, false) AS arrival_anomaly, coalesce(is_volatility_anomaly, false) AS event_anomaly
FROM arrival
FULL JOIN event_minutes USING (symbol, window_end_ms)
