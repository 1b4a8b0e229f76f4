SELECT symbol, window_end_ms, coalesce(fresh.average_price, stored.average_price) AS average_price,
       coalesce(fresh.is_volatility_anomaly, stored.is_volatility_anomaly) AS is_volatility_anomaly,
       CASE WHEN fresh.symbol IS NULL THEN 'kept' WHEN stored.symbol IS NULL THEN 'inserted' ELSE 'updated' END
           AS merge_action
FROM latest_published AS stored
FULL JOIN arrival_minutes AS fresh USING (symbol, window_end_ms)
