WITH marked AS (
    SELECT partition_id, msg_offset, reason,
           coalesce(msg_offset < min(msg_offset) FILTER (arrived_at >= TIMESTAMPTZ '2025-02-12 00:00:30+00')
                                 OVER (PARTITION BY partition_id), true) AS is_early
    FROM tick_verdicts
), runs AS (
    SELECT *, 1 AS run_number, 'market-analyzer' AS group_name, is_early AS in_run, is_early AS is_read FROM marked
    UNION ALL SELECT *, 2, 'serving', true, true FROM marked
    UNION ALL SELECT *, 3, 'market-analyzer', NOT is_early, true FROM marked
)
SELECT run_number, partition_id, group_name, count(*) FILTER (in_run) AS read_count,
       count(*) FILTER (in_run AND reason IS NULL) AS tick_count, max(msg_offset) FILTER (is_read) AS last_offset,
       count(*) FILTER (NOT is_read) AS lag_count
FROM runs
GROUP BY ALL
