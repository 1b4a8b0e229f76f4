WITH hours AS (
    SELECT ceil(window_end_ms / 36e5)::BIGINT * 3600000 AS hour_end_ms, symbol,
           count(*) FILTER (is_volatility_anomaly) AS anomalous_minutes, max(volatility) AS peak_volatility
    FROM event_minutes
    GROUP BY ALL
)
SELECT hour_end_ms, (row_number() OVER ranking)::INT AS place, symbol, anomalous_minutes, peak_volatility
FROM hours
WINDOW ranking AS (PARTITION BY hour_end_ms ORDER BY anomalous_minutes DESC, peak_volatility DESC, symbol)
QUALIFY place <= 10
