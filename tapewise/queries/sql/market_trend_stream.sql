SELECT symbol, window_end_ms, average_price, is_volatility_anomaly FROM message_minutes
