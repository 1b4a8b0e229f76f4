WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS reached, unnest([symbol_b, symbol_a]) AS peer
    FROM peer_correlations
    WHERE correlation >= 0.6
), reach AS (
    SELECT symbol, symbol AS reached FROM instruments
    UNION
    SELECT symbol, peer FROM reach JOIN links USING (reached)
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol
