WITH numbers AS (
    SELECT *, regexp_replace(text, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS trimmed,
           CASE WHEN regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
                THEN trimmed::DOUBLE END AS number,
           coalesce(number, (json_type = 'boolean' AND text = 'true')::DOUBLE) AS coerced
    FROM payload_fields
    WHERE topic = 'ticks'
), ticks AS (
    SELECT partition_id, msg_offset,
           count(*) FILTER (field_name IN ('symbol', 'price', 'volume', 'timestamp')) AS fields,
           max(if(json_type IN ('array', 'object'), '', text)) FILTER (field_name = 'symbol') AS symbol,
           max(coerced) FILTER (field_name = 'price') AS price,
           max(number IS NULL) FILTER (field_name = 'price') AS is_price_coerced,
           max(coalesce(try_cast(trunc(coerced) AS INTEGER), 0)) FILTER (field_name = 'volume') AS volume,
           max(text) FILTER (field_name = 'timestamp' AND json_type = 'string') AS timestamp_text
    FROM numbers
    GROUP BY ALL
), spelt AS (
    SELECT *, regexp_extract(
        timestamp_text,
        '^(\d{4}-\d\d-\d\d)T([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d{1,9}))?)?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))(?:\[[^\]]+\])?$',
        ['day', 'hour', 'minute', 'second', 'fraction', 'sign', 'zone_hour', 'zone_minute']) AS part
    FROM ticks
), timed AS (
    SELECT *,
           if(part.sign = '-', -1, 1) * (concat(0, part.zone_hour)::INT * 60 + concat(0, part.zone_minute)::INT) AS zone,
           CASE WHEN abs(zone) <= 1080 THEN
               epoch_us(try_cast(part.day AS DATE))
               + (concat(0, part.hour)::BIGINT * 60 + concat(0, part.minute)::BIGINT - zone) * 60000000
               + concat(0, part.second)::BIGINT * 1000000 + concat(part.fraction, '000000')[:6]::BIGINT
           END AS tick_us
    FROM spelt
)
SELECT *, make_timestamptz(tick_us) AS tick_time,
       (floor(epoch_us(arrived_at) / 6e7)::BIGINT + 1) * 60000 AS arrival_end_ms,
       CASE WHEN object IS NULL THEN 'malformed_json'
            WHEN coalesce(fields, 0) < 4 THEN 'missing_field'
            WHEN tick_us IS NULL THEN 'bad_timestamp' END AS reason
FROM payload_objects
LEFT JOIN timed USING (partition_id, msg_offset)
WHERE topic = 'ticks'
