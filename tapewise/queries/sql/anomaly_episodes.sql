WITH alerts AS (
    SELECT *, lag(window_end_ms) OVER series IS DISTINCT FROM window_end_ms - 60000 AS is_first
    FROM event_minutes
    WHERE is_volatility_anomaly
    WINDOW series AS (PARTITION BY symbol ORDER BY window_end_ms)
)
SELECT symbol, min(window_end_ms) - 60000 AS start_ms, max(window_end_ms) AS end_ms, count(*) AS minute_count,
       sum(tick_count)::BIGINT AS tick_count, min(low_price) AS low_price, max(high_price) AS high_price,
       max(volatility) AS peak_volatility
FROM (SELECT *, sum(is_first::INT) OVER (PARTITION BY symbol ORDER BY window_end_ms) AS episode FROM alerts)
GROUP BY symbol, episode
