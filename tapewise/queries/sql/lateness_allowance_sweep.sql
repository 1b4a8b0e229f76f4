WITH settings AS (
    SELECT unnest([0, 1, 5, 30, 60, 120, 300, 600]) AS allowance_seconds
), marked AS (
    SELECT *, received_us < (event_end_ms + allowance_seconds * 1000) * 1000 AS is_kept
    FROM (SELECT *, unnest([0, 1, 5, 30, 60, 120, 300, 600]) AS allowance_seconds FROM tradable_ticks)
), minutes AS (
    SELECT allowance_seconds, count(*) FILTER (is_kept) AS kept, count(*) FILTER (NOT is_kept) AS dropped,
           (max(price) - min(price)) / min(price) > 0.02 AS is_alert,
           min(price) FILTER (is_kept) AS low, max(price) FILTER (is_kept) AS high
    FROM marked
    GROUP BY allowance_seconds, symbol, event_end_ms
)
SELECT allowance_seconds, coalesce(sum(dropped), 0)::BIGINT AS dropped_ticks,
       count(*) FILTER (dropped > 0) AS affected_windows, count(*) FILTER (kept = 0) AS lost_windows,
       count(*) FILTER (is_alert AND (kept = 0 OR (high - low) / low <= 0.02)) AS missed_alerts
FROM settings
LEFT JOIN minutes USING (allowance_seconds)
GROUP BY ALL
