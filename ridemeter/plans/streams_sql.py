"""Batch equivalents of the streaming jobs, as DuckDB SQL over the complete feeds."""

from ridemeter.plans.ingest_sql import REPLAYED_LINES
from ridemeter.plans.shared_sql import (
    EVENTS,
    EVENTS_WITH_DROP_FLAG,
    MESSAGE_TRIPS,
    MESSAGES,
    METRIC_AGGREGATES,
    PARSED_MESSAGES,
    COUNTER_READINGS,
    SAMPLES,
    TRIP_FIELDS,
    VALID_EVENTS,
    with_utc_timestamps,
    prepare_trips,
    minute_metrics,
    seconds_between,
)
from ridemeter.plans.windows_sql import WATERMARK_PROGRESS

_WINDOW_CLOSED_PREDICATE = (
    "window_end + INTERVAL 5 MINUTE <= (SELECT max(event_time) FROM trips)"
)

CLOSED_WINDOWS = f"""
WITH trips AS {MESSAGE_TRIPS}
SELECT 'region:' || region_id || ':window:' || epoch(window_start)::BIGINT AS store_key, *
FROM ({minute_metrics("trips")}) WHERE {_WINDOW_CLOSED_PREDICATE}"""

REJECTED_MESSAGES = f"""
SELECT log_partition, log_offset, payload AS original_message, 'JSON_PARSING_ERROR' AS error_type,
    'TripMetricsJob' AS processing_component, 'Failed to parse JSON to TripEvent' AS error_reason
FROM {PARSED_MESSAGES} WHERE status <> 'ok'"""

WINDOWS_AFTER_RESTART = f"""
WITH trips AS {MESSAGE_TRIPS},
peak AS (
    SELECT date_trunc('minute', logged_at) + INTERVAL 30 SECOND AS stopped_at
    FROM {MESSAGES} GROUP BY stopped_at ORDER BY count(*) DESC, stopped_at LIMIT 1),
first_run AS (
    SELECT coalesce(max(event_time) - INTERVAL 5 MINUTE, '-infinity') AS watermark
    FROM trips WHERE logged_at < (FROM peak)),
counted AS (
    SELECT * FROM trips
    WHERE logged_at < (FROM peak) OR date_trunc('minute', event_time) + INTERVAL 1 MINUTE > (FROM first_run))
SELECT region_id, window_start, window_end,
    CASE WHEN window_end <= (FROM first_run) THEN 1 ELSE 2 END AS closed_in_run,
    * EXCLUDE (region_id, window_start, window_end)
FROM ({minute_metrics("counted")}) WHERE {_WINDOW_CLOSED_PREDICATE}"""

LATEST_WINDOWS_FROM_CSV = f"""
WITH trips AS ({REPLAYED_LINES})
SELECT region_id, window_start, window_end, count(*) OVER own AS stored_windows,
    (sum(trip_count) OVER own)::BIGINT AS stored_trips, * EXCLUDE (region_id, window_start, window_end)
FROM ({minute_metrics("trips")}) WHERE {_WINDOW_CLOSED_PREDICATE}
WINDOW own AS (PARTITION BY region_id) QUALIFY window_start = max(window_start) OVER own"""

WINDOWS_WITHOUT_DROPPED_TRIPS = minute_metrics(
    f"(SELECT * FROM {EVENTS_WITH_DROP_FLAG} WHERE NOT dropped)"
)

_UPLOADED_TRIPS = with_utc_timestamps(
    """(
    SELECT upload, unnest(events, recursive := true)
    FROM (SELECT *, row_number() OVER () AS upload FROM trip_batches))""",
    "event_time",
)

SHARED_WATERMARK_WINDOWS = f"""
WITH ticks AS ({WATERMARK_PROGRESS}),
trips AS (SELECT *, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end FROM {prepare_trips(EVENTS)})
SELECT region_id, window_end - INTERVAL 1 MINUTE AS window_start, window_end, closed_at, {METRIC_AGGREGATES}
FROM (SELECT *, (SELECT min(tick) FROM ticks WHERE watermark >= window_end) AS closed_at FROM trips)
WHERE logged_at < closed_at GROUP BY region_id, window_end, closed_at"""

HOURLY_UPLOAD_TOTALS = f"""
SELECT region_id, date_trunc('hour', event_time) AS hour_start, count(DISTINCT upload) AS upload_count, {METRIC_AGGREGATES}
FROM {prepare_trips(_UPLOADED_TRIPS)} GROUP BY region_id, hour_start"""

DEDUPLICATED_TRIPS = f"""
SELECT log_partition, log_offset, logged_at, {TRIP_FIELDS} FROM {EVENTS} WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY logged_at, log_partition, log_offset) = 1"""

LATEST_MINUTE_METRICS = f"""
SELECT * FROM ({minute_metrics(EVENTS)}) QUALIFY window_start = max(window_start) OVER (PARTITION BY region_id)"""

SLIDING_TRENDS = f"""
SELECT region_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS trip_count, sum(fare) AS revenue, avg(fare) AS avg_fare
FROM (SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start FROM {VALID_EVENTS})
GROUP BY region_id, window_start"""

SILENCE_ALERTS = f"""
SELECT *, {seconds_between("silent_from", "silent_until")} AS silent_seconds
FROM (
    SELECT scope, lag(logged_at) OVER (PARTITION BY scope ORDER BY logged_at) AS silent_from, logged_at AS silent_until
    FROM (SELECT unnest(['all', 'key:' || message_key]) AS scope, logged_at FROM {MESSAGES})
    WHERE scope IS NOT NULL)
WHERE silent_seconds > 300"""

TARGET_DOWN_ALERTS = f"""
WITH rules (job, alert_name, hold) AS (
    VALUES ('trip-api', 'APIDown', 30), ('kafka', 'KafkaDown', 30),
        ('flink-jobmanager', 'FlinkJobManagerDown', 60), ('flink-taskmanager', 'FlinkTaskManagerDown', 60)),
states AS (
    SELECT alert_name, hold, cluster_name, instance, sampled_at, max(sample_value) = 0 AS down
    FROM {SAMPLES} JOIN rules USING (job) WHERE metric_name = 'up' AND isfinite(sample_value) GROUP BY ALL),
outages AS (
    SELECT *, min(sampled_at) OVER (PARTITION BY alert_name, cluster_name, instance, resolved_at) AS down_at
    FROM (
        SELECT *, min(sampled_at) FILTER (NOT down) OVER (
            PARTITION BY alert_name, cluster_name, instance ORDER BY sampled_at DESC) AS resolved_at
        FROM states)
    WHERE down)
SELECT alert_name, cluster_name, instance, down_at, min(sampled_at) AS firing_at, resolved_at
FROM outages WHERE sampled_at >= down_at + to_seconds(hold) GROUP BY ALL"""

MESSAGE_TOTALS = f"""
SELECT *, sum(event_count) OVER (PARTITION BY cluster_name ORDER BY minute_start) AS running_total
FROM (
    SELECT cluster_name, date_trunc('minute', sampled_at) AS minute_start, sum(rise) AS event_count
    FROM {COUNTER_READINGS}
    WHERE metric_name = 'kafka_server_BrokerTopicMetrics_Count' AND rise IS NOT NULL
        AND labels['name'] = 'MessagesInPerSec' AND labels['topic'] = 'events'
    GROUP BY ALL)"""
