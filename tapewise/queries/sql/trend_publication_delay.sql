SELECT window_end_ms, count(*) AS trend_count, count(*) FILTER (delay_ms < 1000) AS prompt_count,
       count(*) FILTER (message_count > 1) AS resent_count,
       avg(delay_ms) AS mean_delay_ms, max(delay_ms) AS max_delay_ms
FROM (SELECT *, epoch_ms(first_arrival) - window_end_ms AS delay_ms FROM latest_published)
GROUP BY window_end_ms
