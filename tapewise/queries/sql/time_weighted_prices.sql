WITH standing AS (
    SELECT symbol, price, tick_us, lead(tick_us) OVER (PARTITION BY symbol ORDER BY tick_us, tick_id) AS until_us
    FROM tradable_ticks
), parts AS (
    SELECT symbol, window_end_ms, price,
           least(until_us, window_end_ms * 1000) - greatest(tick_us, (window_end_ms - 60000) * 1000) AS stood_us
    FROM event_minutes
    JOIN standing USING (symbol)
)
SELECT symbol, window_end_ms, sum(price * stood_us) / sum(stood_us) AS twap, sum(stood_us)::BIGINT AS covered_us
FROM parts
WHERE stood_us > 0
GROUP BY ALL
