SELECT symbol, window_end_ms, average_price, is_volatility_anomaly, message_count FROM latest_published
