SELECT tick_id, symbol, row_number() OVER series AS seq, price, price / lag(price) OVER series - 1 AS step_return
FROM (SELECT DISTINCT * FROM tradable_ticks)
WINDOW series AS (PARTITION BY symbol ORDER BY tick_time, tick_id)
