SELECT symbol, count(*) AS return_count,
       CASE WHEN min(market) = max(market) THEN NULL
            WHEN min(change) = max(change) THEN 0
            ELSE regr_slope(change, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(change) < max(change) THEN corr(change, market) END AS correlation
FROM (SELECT *, avg(change) OVER (PARTITION BY slot) AS market FROM five_minute_returns)
GROUP BY symbol
HAVING count(*) >= 20
