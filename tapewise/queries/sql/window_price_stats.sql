WITH minutes AS (
    SELECT symbol, (floor(epoch_us(received_at) / 6e7)::BIGINT + 1) * 60000 AS window_end_ms,
           count(*) AS tick_count, sum(price) AS price_sum,
           min(price) FILTER (NOT isnan(price)) AS min_price, max(price) FILTER (NOT isnan(price)) AS max_price,
           avg(price) AS average_price
    FROM feed_ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (lo, hi), if(lo = 0, 'inf'::DOUBLE, (hi - lo) / lo) AS volatility,
       volatility > 0.02 AND NOT isnan(volatility) AS is_volatility_anomaly
FROM (SELECT *, least(min_price, 1.7976931348623157e308) AS lo, greatest(max_price, 4.9e-324) AS hi FROM minutes)
