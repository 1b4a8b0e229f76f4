WITH moves AS (
    SELECT symbol, (floor(tick_us / 36e8)::BIGINT + 1) * 3600000 AS hour_end_ms,
           ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY tick_time, tick_id)) AS move
    FROM (SELECT DISTINCT * FROM tradable_ticks)
)
SELECT symbol, hour_end_ms, count(*) AS return_count, sqrt(sum(move * move)) AS realized_volatility,
       max(abs(move)) AS largest_move
FROM moves
WHERE move IS NOT NULL
GROUP BY ALL
