SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.sector_id, count(*) AS common_windows,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM five_minute_returns AS a
JOIN five_minute_returns AS b ON a.sector_id = b.sector_id AND a.slot = b.slot AND a.symbol < b.symbol
GROUP BY ALL
HAVING count(*) >= 20
