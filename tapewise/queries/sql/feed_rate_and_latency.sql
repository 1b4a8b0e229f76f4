WITH lags AS (
    SELECT epoch_us(received_at) AS received_us, received_us - epoch_us(tick_time) AS lag_us,
           count(*) OVER (PARTITION BY floor(received_us / 1e6)) AS in_second
    FROM feed_ticks
)
SELECT (floor(received_us / 6e7)::BIGINT + 1) * 60000 AS window_end_ms, count(*) AS tick_count,
       max(in_second) AS peak_per_second, count(*) FILTER (lag_us < 0) AS early_count,
       count(*) FILTER (lag_us BETWEEN 0 AND 999999) AS sub_second_count,
       count(*) FILTER (lag_us BETWEEN 1000000 AND 59999999) AS delayed_count,
       count(*) FILTER (lag_us >= 60000000) AS late_count, count(*) FILTER (lag_us IS NULL) AS untimed_count,
       max(lag_us) AS max_lag_us
FROM lags
GROUP BY ALL
