WITH learned AS (
    SELECT symbol, count(*) AS minutes, list_sort(list(volatility))[(19 * count(*) + 19) // 20] AS percentile
    FROM event_minutes
    WHERE window_end_ms <= epoch_ms(TIMESTAMP '2025-02-12 01:00:00') AND volatility > 0
    GROUP BY symbol
)
SELECT symbol, window_end_ms, volatility, coalesce(minutes, 0) AS training_minutes,
       if(minutes >= 20, percentile, 0.02) AS threshold, volatility > threshold AS is_anomaly
FROM event_minutes
LEFT JOIN learned USING (symbol)
WHERE window_end_ms > epoch_ms(TIMESTAMP '2025-02-12 01:00:00')
