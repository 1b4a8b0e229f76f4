SELECT symbol, make_timestamp(tick_us)::DATE AS trade_date, count(*) AS tick_count, sum(volume)::BIGINT AS total_volume,
       min(tick_time) AS first_tick_time, max(tick_time) AS last_tick_time
FROM accepted_ticks
GROUP BY ALL
