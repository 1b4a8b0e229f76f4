WITH decided AS (
    SELECT *, list_reduce(
        list(window_end_ms) OVER (PARTITION BY symbol ORDER BY window_end_ms),
        lambda notified, alert: if(alert >= notified + 300000, alert, notified)
    ) AS notified_end_ms
    FROM arrival_minutes
    WHERE is_volatility_anomaly
)
SELECT symbol, window_end_ms, volatility, notified_end_ms = window_end_ms AS is_notified, notified_end_ms FROM decided
