WITH members AS (
    SELECT * FROM instruments WHERE sector_id IS NOT NULL AND isfinite(opening_price) AND opening_price > 0
), closes AS (
    SELECT symbol, sector_id, (floor(epoch_us(received_at) / 6e7)::BIGINT + 1) * 60000 AS window_end_ms,
           last(price ORDER BY received_at, tick_id) AS price
    FROM priced_ticks JOIN members USING (symbol)
    GROUP BY ALL
), grid AS (
    SELECT * FROM (SELECT DISTINCT sector_id, window_end_ms FROM closes) JOIN members USING (sector_id)
)
SELECT g.sector_id, g.window_end_ms, 100 * avg(coalesce(c.price, opening_price) / opening_price) AS index_level,
       count(*) AS member_count, count(*) FILTER (c.window_end_ms = g.window_end_ms) AS active_count
FROM grid g ASOF LEFT JOIN closes c ON g.symbol = c.symbol AND g.window_end_ms >= c.window_end_ms
GROUP BY g.sector_id, g.window_end_ms
