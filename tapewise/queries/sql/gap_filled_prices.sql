SELECT symbol, window_end_ms + stale_minutes * 60000 AS window_end_ms, close_price,
       if(stale_minutes = 0, tick_count, 0) AS tick_count, stale_minutes::INT AS stale_minutes
FROM (SELECT *, unnest(range(16)) AS stale_minutes FROM event_minutes) AS carried
QUALIFY row_number() OVER (
    PARTITION BY symbol, carried.window_end_ms + stale_minutes * 60000 ORDER BY stale_minutes
) = 1
