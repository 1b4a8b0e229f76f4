WITH states AS (
    SELECT symbol, window_end_ms, row_number() OVER series AS entry,
           avg(average_price) OVER (series ROWS 4 PRECEDING) AS fast_average,
           avg(average_price) OVER (series ROWS 19 PRECEDING) AS slow_average,
           if(fast_average > slow_average * 1.000000001, 'up', 'down') AS direction
    FROM event_minutes
    WINDOW series AS (PARTITION BY symbol ORDER BY window_end_ms)
)
SELECT symbol, window_end_ms, direction, fast_average, slow_average
FROM states
QUALIFY entry >= 21 AND direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY entry)
