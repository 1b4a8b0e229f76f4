SELECT partition_id, msg_offset, symbol, price, volume, tick_time FROM accepted_ticks
