WITH ticks AS (
    SELECT DISTINCT * FROM priced_ticks
), trends AS (
    SELECT symbol, arrival_end_ms + 60000 AS arrival_end_ms, avg(price) AS previous_average,
           (max(price) - min(price)) / min(price) > 0.02 AS previous_anomaly
    FROM ticks
    GROUP BY ALL
)
SELECT tick_id, symbol, price, previous_average, previous_anomaly, price / previous_average AS price_ratio
FROM ticks
LEFT JOIN trends USING (symbol, arrival_end_ms)
