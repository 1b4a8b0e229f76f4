SELECT partition_id, msg_offset, timestamp_text, tick_time, if(tick_us IS NULL, NULL, zone) AS offset_minutes
FROM tick_verdicts
WHERE timestamp_text IS NOT NULL
