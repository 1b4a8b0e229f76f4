WITH falls AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY tick_time, tick_id) AS peak, (peak - price) / peak AS fall
    FROM tradable_ticks
), first_times AS (
    SELECT symbol, price AS peak, min(tick_time) AS peak_time FROM tradable_ticks GROUP BY ALL
)
SELECT symbol, fall AS max_drawdown, peak AS peak_price, peak_time, price AS trough_price, tick_time AS trough_time
FROM falls
JOIN first_times USING (symbol, peak)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, tick_time, tick_id) = 1
