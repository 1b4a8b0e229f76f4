SELECT arrival_end_ms AS window_end_ms, count(*) AS message_count,
       count(*) FILTER (reason IS NULL) AS accepted_count,
       count(*) FILTER (reason = 'malformed_json') AS malformed_json_count,
       count(*) FILTER (reason = 'missing_field') AS missing_field_count,
       count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp_count,
       count(*) FILTER (reason IS NULL AND is_price_coerced) AS coerced_price_count
FROM tick_verdicts
GROUP BY ALL
