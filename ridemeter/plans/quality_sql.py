"""Topic health and dead-letter queries in DuckDB SQL."""

from ridemeter.plans.shared_sql import (
    EVENTS,
    PARSED_MESSAGES,
    TRIP_FIELDS,
    with_utc_timestamps,
    nearest_rank_percentile,
    parse_messages,
    parse_strict_json_object,
)

PARSE_QUALITY_BY_HOUR = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS message_count,
    count(*) FILTER (status = 'ok') AS accepted_count, count(*) FILTER (status <> 'ok') AS rejected_count,
    count(*) FILTER (payload = 'health_check_ping') AS ping_count,
    count(*) FILTER (status = 'ok' AND fare + duration + distance IS NULL) AS incomplete_count,
    count(*) FILTER (region_id NOT BETWEEN 1 AND 100) AS repaired_region_count,
    100 * accepted_count / message_count AS success_pct
FROM {PARSED_MESSAGES} GROUP BY hour_start"""

REGION_KEY_AUDIT = """
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY region_key) AS key_share
FROM (
    SELECT CASE WHEN region_id IS NULL THEN -1 ELSE least(greatest(abs(region_id::HUGEINT), 1), 100) END::BIGINT
            AS region_key,
        CASE WHEN region_id IS NULL THEN 'missing' WHEN region_id BETWEEN 1 AND 100 THEN 'kept'
            WHEN region_id BETWEEN -100 AND -1 THEN 'mirrored' ELSE 'clamped' END AS treatment,
        count(*) AS trip_count, count(DISTINCT region_id) AS raw_id_count
    FROM trip_events GROUP BY ALL)"""

DUPLICATE_TRIPS = f"""
SELECT trip_id, count(*) AS copies, count(DISTINCT (region_id, event_time, fare, duration, distance)) AS variants,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    coalesce(sum(fare) FILTER (copy_no > 1 AND isfinite(fare)), 0) AS surplus_fare
FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY logged_at, log_partition, log_offset) AS copy_no
    FROM {EVENTS} WHERE trip_id IS NOT NULL)
GROUP BY trip_id HAVING count(*) > 1"""

LATENCY_BY_HOUR = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS trip_count,
    {nearest_rank_percentile("ms", 50)} AS p50_ms, {nearest_rank_percentile("ms", 95)} AS p95_ms, {nearest_rank_percentile("ms", 99)} AS p99_ms,
    max(ms) AS max_ms, count(*) FILTER (ms < 0) AS early_count,
    count(*) FILTER (ms <= 3000) / count(*) AS within_target_share
FROM (SELECT logged_at, epoch_us(logged_at) // 1000 - epoch_us(event_time) // 1000 AS ms FROM {EVENTS})
WHERE ms IS NOT NULL GROUP BY hour_start"""

PARTITION_LOAD = """
WITH totals AS (
    SELECT log_partition, count(*) AS message_count, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
        count(*) - count(message_key) AS keyless_count, count(DISTINCT message_key) AS key_count
    FROM trip_messages GROUP BY log_partition),
leaders AS (
    SELECT log_partition, message_key AS top_key, count(*) AS top_count
    FROM trip_messages WHERE message_key IS NOT NULL GROUP BY log_partition, message_key
    QUALIFY row_number() OVER (PARTITION BY log_partition ORDER BY count(*) DESC, message_key) = 1)
SELECT totals.*, top_key, top_count / message_count AS top_key_share,
    message_count / avg(message_count) OVER () AS load_ratio
FROM totals LEFT JOIN leaders USING (log_partition)"""

DEAD_LETTER_PREVIEWS = """
SELECT log_partition, log_offset, 'DLQ: ' || left(envelope, 100) || '...' AS preview FROM dead_letters"""

_DEAD_LETTERS = with_utc_timestamps("dead_letters", "logged_at")
_PARSED_DEAD_LETTERS = f"""(
    SELECT logged_at, envelope,
        content IS NOT NULL AND coalesce(json_type(content, 'originalMessage'), 'NULL') IN ('VARCHAR', 'NULL')
            AS intact,
        CASE WHEN intact THEN content ->> 'originalMessage' END AS original_message
    FROM (SELECT *, {parse_strict_json_object("envelope")} AS content FROM {_DEAD_LETTERS}))"""

DEAD_LETTER_CAUSES_BY_DAY = f"""
SELECT log_date, cause, count(*) AS letter_count, count(DISTINCT envelope) AS distinct_letters,
    count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS day_share,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM (
    SELECT *, logged_at::DATE AS log_date, CASE WHEN intact THEN status ELSE 'broken_envelope' END AS cause
    FROM {parse_messages(_PARSED_DEAD_LETTERS, "original_message")})
GROUP BY log_date, cause"""

DEAD_LETTER_SPIKES = f"""
SELECT interval_start, letter_count, earlier / 12 AS baseline, letter_count / nullif(earlier / 12, 0) AS spike_ratio
FROM (
    SELECT *, coalesce(sum(letter_count) OVER (
        ORDER BY interval_start RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING
    ), 0) AS earlier
    FROM (
        SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) AS interval_start, count(*) AS letter_count
        FROM {_DEAD_LETTERS} GROUP BY ALL))
WHERE letter_count >= 5 AND letter_count * 4 > earlier"""

RECOVERED_TRIPS = f"""
SELECT original_message, region_id::VARCHAR AS message_key, {TRIP_FIELDS}, count(*) AS letter_count
FROM {parse_messages(_PARSED_DEAD_LETTERS, "original_message", unknown_fields_matter=False)}
WHERE status = 'ok' GROUP BY ALL"""
