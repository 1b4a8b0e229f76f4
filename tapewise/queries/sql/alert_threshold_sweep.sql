WITH settings AS (
    SELECT window_seconds, unnest([50, 100, 200, 500]) AS threshold_bp FROM unnest([10, 60, 300]) AS sizes(window_seconds)
), spans AS (
    SELECT window_seconds, symbol, (max(price) - min(price)) / min(price) AS volatility
    FROM (SELECT *, unnest([10, 60, 300]) AS window_seconds FROM tradable_ticks)
    GROUP BY window_seconds, symbol, floor(tick_us / (window_seconds * 1e6))
)
SELECT window_seconds, threshold_bp, count(symbol) AS window_count,
       count(*) FILTER (volatility > threshold_bp / 1e4) AS alert_count,
       count(DISTINCT symbol) FILTER (volatility > threshold_bp / 1e4) AS alerted_symbols
FROM settings
LEFT JOIN spans USING (window_seconds)
GROUP BY ALL
