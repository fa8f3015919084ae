"""The window and lateness queries in DuckDB SQL."""

from ridemeter.plans.shared_sql import (
    EVENTS,
    EVENTS_WITH_DROP_FLAG,
    MESSAGE_TRIPS,
    METRIC_AGGREGATES,
    PARSED_MESSAGES,
    prepare_trips,
    minute_metrics,
    nearest_rank_percentile,
    seconds_between,
)

WINDOW_METRICS = minute_metrics(EVENTS)

WINDOW_METRICS_WITH_ARRIVAL_FALLBACK = minute_metrics(f"""(
    SELECT read_region_id AS region_id, coalesce(read_event_time, logged_at) AS event_time,
        read_fare AS fare, read_duration AS duration, read_distance AS distance
    FROM {PARSED_MESSAGES} WHERE status IN ('ok', 'bad_time'))""")

WINDOW_ROLLUPS = " UNION ALL ".join(
    f"""
SELECT '{size}' AS window_size, region_id, window_start, window_start + INTERVAL {interval} AS window_end, {METRIC_AGGREGATES},
    coalesce({nearest_rank_percentile("duration", 99)}, 0)::DOUBLE AS p99_duration
FROM (SELECT *, time_bucket(INTERVAL {interval}, event_time) AS window_start FROM {prepare_trips(EVENTS)})
GROUP BY region_id, window_start"""
    for size, interval in (("5m", "5 MINUTE"), ("1h", "1 HOUR"), ("1d", "1 DAY"))
)

WINDOW_ASSIGNMENT = f"""
SELECT log_partition, log_offset, trip_id, epoch_us(event_time) // 1000 AS event_millis,
    date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    '[' || window_start || ' - ' || window_end || ']' AS window_label
FROM {EVENTS}"""

REBUILT_HISTORY = (
    f"SELECT window_start::DATE AS event_date, * FROM ({minute_metrics(MESSAGE_TRIPS)})"
)

LATE_TRIPS = f"""
SELECT log_partition, log_offset, trip_id, region_id, event_time,
    make_timestamp(epoch_us(high_mark) // 1000 * 1000) - INTERVAL 5 MINUTE AS watermark,
    epoch_us(watermark) // 1000 - epoch_us(event_time) // 1000 AS delay_ms,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark AS window_closed
FROM {EVENTS_WITH_DROP_FLAG} WHERE delay_ms > 0"""

LATE_LOSSES = f"""
SELECT region_id, minute::DATE AS event_date, sum(trips)::BIGINT AS trip_count, sum(lost)::BIGINT AS dropped_trips,
    coalesce(sum(fare), 0) AS dropped_fare, count(*) AS window_count,
    count(*) FILTER (lost BETWEEN 1 AND trips - 1) AS short_windows, count(*) FILTER (lost = trips) AS lost_windows
FROM (
    SELECT region_id, date_trunc('minute', event_time) AS minute, count(*) AS trips,
        count(*) FILTER (dropped) AS lost, sum(fare) FILTER (dropped) AS fare
    FROM {prepare_trips(EVENTS_WITH_DROP_FLAG)} GROUP BY ALL)
GROUP BY ALL"""

ALLOWANCE_TRADEOFF = f"""
SELECT allowance_seconds, count(event_time) AS trip_count, count(*) FILTER (event_time < watermark) AS late_trips,
    count(*) FILTER (date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark) AS dropped_trips,
    dropped_trips / nullif(trip_count, 0) AS dropped_share
FROM (
    SELECT *, high_mark - to_seconds(allowance_seconds) AS watermark
    FROM (SELECT unnest([0, 20, 60, 300, 1800, 3600]) AS allowance_seconds) LEFT JOIN {EVENTS_WITH_DROP_FLAG} ON true)
GROUP BY allowance_seconds"""

WATERMARK_PROGRESS = f"""
WITH minutes AS (
    SELECT log_partition, date_trunc('minute', logged_at) + INTERVAL 1 MINUTE AS tick,
        max(event_time) AS newest, max(logged_at) AS heard
    FROM {EVENTS} WHERE event_time IS NOT NULL GROUP BY ALL),
marks AS (
    SELECT tick, heard >= tick - INTERVAL 10 SECOND AS active,
        max(newest) OVER (PARTITION BY log_partition ORDER BY tick) - INTERVAL 5 MINUTE AS mark
    FROM (
        SELECT DISTINCT tick, unnest((SELECT list(DISTINCT log_partition) FROM minutes)) AS log_partition FROM minutes)
    LEFT JOIN minutes USING (tick, log_partition))
SELECT *, {seconds_between("watermark", "tick")} AS lag_seconds
FROM (
    SELECT tick, count(*) FILTER (active) AS active_partitions,
        max(coalesce(min(mark) FILTER (active), max(mark))) OVER (ORDER BY tick) AS watermark
    FROM marks GROUP BY tick)"""
