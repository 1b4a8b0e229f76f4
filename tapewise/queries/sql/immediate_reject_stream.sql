SELECT partition_id, msg_offset, arrived_at, payload, reason,
       arrived_at < TIMESTAMPTZ '2025-02-11 23:30:50+00'
           AND partition_id > (SELECT min(partition_id) FROM tick_messages) AS logged_at_pause
FROM tick_verdicts
WHERE reason IS NOT NULL
