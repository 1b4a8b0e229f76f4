WITH pauses AS (
    SELECT *, received_us - lag(received_us) OVER (PARTITION BY symbol ORDER BY received_us) AS pause_us
    FROM priced_ticks
), bursts AS (
    SELECT *, count(*) FILTER (pause_us > 30000000) OVER (PARTITION BY symbol ORDER BY received_us) AS burst
    FROM pauses
)
SELECT symbol, min(received_at) AS burst_start, max(received_at) AS burst_end, count(*) AS tick_count,
       avg(price) AS average_price, (max(price) - min(price)) / min(price) > 0.02 AS is_volatility_anomaly
FROM bursts
GROUP BY symbol, burst
