WITH usable AS (
    SELECT symbol, arrival_end_ms AS window_end_ms, price, reason, if(isnan(price), NULL, price) AS comparable,
           unnest(if(reason IS NULL, ['before', 'after'], ['after'])) AS side
    FROM tick_verdicts
    WHERE symbol IS NOT NULL AND price IS NOT NULL
), trends AS (
    SELECT symbol, window_end_ms, side, count(reason) AS recovered_count, count(*) AS tick_count, avg(price) AS mean,
           min(comparable) AS low, max(comparable) AS high,
           coalesce(low IN (0, 'inf'::DOUBLE) OR (low > 0 AND (high - low) / low > 0.02), false) AS flag
    FROM usable
    GROUP BY symbol, window_end_ms, side
)
SELECT a.symbol, a.window_end_ms, a.recovered_count, a.tick_count, a.mean AS average_price,
       a.flag AS is_volatility_anomaly, b.mean AS previous_average, b.flag AS previous_anomaly
FROM trends a
LEFT JOIN trends b ON a.symbol = b.symbol AND a.window_end_ms = b.window_end_ms AND b.side = 'before'
WHERE a.recovered_count > 0
