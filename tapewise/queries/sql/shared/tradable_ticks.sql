SELECT * FROM priced_ticks WHERE tick_time IS NOT NULL
