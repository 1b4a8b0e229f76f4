SELECT symbol, seq,
       opening_price * product(1 + if(isfinite(step_return), step_return, 0)) OVER (PARTITION BY symbol ORDER BY seq)
           AS price
FROM (SELECT DISTINCT * FROM tick_returns)
JOIN instruments USING (symbol)
