WITH days AS (
    SELECT symbol, epoch_ms(window_end_ms - 60000)::DATE AS trade_date, sum(tick_count)::BIGINT AS tick_count,
           sum(turnover) AS turnover, last(close_price ORDER BY window_end_ms) AS close_price,
           count(*) FILTER (is_volatility_anomaly) AS anomalous_minutes
    FROM event_minutes
    GROUP BY ALL
)
SELECT days.*, instruments.symbol IS NOT NULL AS is_listed,
       if(isfinite(opening_price) AND opening_price > 0, close_price / opening_price, NULL) AS close_to_opening
FROM days
LEFT JOIN instruments ON instruments.symbol = days.symbol
