SELECT symbol, window_end_ms, average_price, is_volatility_anomaly, tick_count FROM message_minutes
