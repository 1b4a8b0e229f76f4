SELECT partition_id, msg_offset, payload, reason FROM tick_verdicts WHERE reason IS NOT NULL
