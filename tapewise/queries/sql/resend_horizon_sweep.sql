WITH spans AS (
    SELECT epoch_us(max(received_at)) - epoch_us(min(received_at)) AS span_us
    FROM feed_ticks
    GROUP BY symbol, price, volume, tick_time
    HAVING count(*) > 1
)
SELECT horizon_seconds, (SELECT count(*) FROM spans) AS repeated_ticks,
       (SELECT count(*) FROM spans WHERE span_us > horizon_seconds * 1e6) AS missed_ticks
FROM unnest([0, 1, 5, 30, 60, 300, 600, 3600]) AS horizons(horizon_seconds)
