SELECT symbol, window_end_ms, sent.average_price AS published_price, truth.average_price AS recomputed_price,
       CASE WHEN sent.symbol IS NULL THEN 'missing'
            WHEN truth.symbol IS NULL THEN 'unexpected'
            WHEN sent.is_volatility_anomaly <> truth.is_volatility_anomaly THEN 'flag_differs'
            WHEN NOT isfinite(published_price) OR abs(published_price - recomputed_price) > 0.001 * recomputed_price
                THEN 'price_differs'
            ELSE 'agrees' END AS status
FROM latest_published AS sent
FULL JOIN arrival_minutes AS truth USING (symbol, window_end_ms)
WHERE window_end_ms IN (SELECT window_end_ms FROM latest_published INTERSECT SELECT window_end_ms FROM arrival_minutes)
