SELECT symbol, count(*) AS tick_count, count(DISTINCT partition_id) AS partition_count,
       count(*) FILTER (msg_key IS DISTINCT FROM symbol) AS wrong_key_count,
       count(*) FILTER (tick_us < previous_us) AS out_of_order_count
FROM (
    SELECT *, lag(tick_us) OVER (PARTITION BY symbol, partition_id ORDER BY msg_offset) AS previous_us
    FROM accepted_ticks
)
GROUP BY symbol
