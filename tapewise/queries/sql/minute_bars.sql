SELECT symbol, window_end_ms, open_price, high_price, low_price, close_price, tick_count, total_volume,
       turnover / nullif(total_volume, 0) AS vwap
FROM event_minutes
