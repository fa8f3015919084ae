"""Monitoring and alerting queries in DuckDB SQL."""

from ridemeter.plans.shared_sql import (
    COUNTER_READINGS,
    SAMPLES,
    SERIES_KEY,
    with_utc_timestamps,
    seconds_between,
)

# Explode each sample into the 20 evaluation ticks whose five-minute lookback window contains it.
_TICK_CTES = f"""
seen AS (
    SELECT *, make_timestamp(((epoch_us(sampled_at) + 14999999) // 15000000 + unnest(range(20))) * 15000000) AS tick
    FROM {COUNTER_READINGS}),
gauges AS (
    SELECT {SERIES_KEY}, tick, any_value(labels) AS labels, arg_max(value, sampled_at) AS value FROM seen GROUP BY ALL),
rates AS (
    SELECT {SERIES_KEY}, tick, any_value(labels) AS labels,
        sum(rise) FILTER (previous_at > tick - INTERVAL 5 MINUTE) AS increase_5m,
        sum(rise) FILTER (previous_at > tick - INTERVAL 1 MINUTE) AS increase_1m,
        increase_5m / {seconds_between("min(sampled_at)", "max(sampled_at)")} AS rate
    FROM seen GROUP BY {SERIES_KEY}, tick HAVING count(*) > 1)"""


def _quantile(probability: float) -> str:
    return f"""arg_min(
        CASE WHEN isinf(bound) THEN lower_bound
            ELSE lower_bound + (bound - lower_bound) * ({probability} * total - below) / (level - below) END,
        bound) FILTER (level >= {probability} * total - 1e-9)"""


_QUANTILE_CTES = f"""
levels AS (
    SELECT *, max(rate) OVER (PARTITION BY cluster_name, instance, handler, tick ORDER BY bound) AS level
    FROM (
        SELECT cluster_name, instance, coalesce(labels['handler'], '') AS handler, tick,
            TRY_CAST(labels['le'] AS DOUBLE) AS bound, sum(rate) AS rate
        FROM rates
        WHERE metric_name = 'http_request_duration_seconds_bucket' AND job = 'trip-api'
            AND bound > 0 AND (isfinite(bound) OR labels['le'] = '+Inf')
        GROUP BY ALL)),
quantiles AS (
    SELECT cluster_name, instance, handler, tick,
        {_quantile(0.5)} AS p50, {_quantile(0.95)} AS p95, {_quantile(0.99)} AS p99
    FROM (
        SELECT *, lag(bound, 1, 0) OVER upward AS lower_bound, lag(level, 1, 0) OVER upward AS below,
            max(level) FILTER (isinf(bound)) OVER (PARTITION BY cluster_name, instance, handler, tick) AS total
        FROM levels WINDOW upward AS (PARTITION BY cluster_name, instance, handler, tick ORDER BY bound))
    WHERE total > 0 GROUP BY ALL HAVING count(*) > 1)"""

_ERRORS_CTE = """
errors AS (
    SELECT cluster_name, instance, tick, sum(rate) AS total_rate,
        coalesce(sum(rate) FILTER (labels['status_code'] LIKE '5__'), 0) AS error_rate,
        error_rate / nullif(total_rate, 0) AS error_ratio, coalesce(round(error_ratio, 9) > 0.1, false) AS breached
    FROM rates WHERE metric_name = 'http_requests_total' AND job = 'trip-api' GROUP BY cluster_name, instance, tick)"""

LATENCY_QUANTILES = f"WITH {_TICK_CTES}, {_QUANTILE_CTES} SELECT * FROM quantiles"

ERROR_RATIO = f"WITH {_TICK_CTES}, {_ERRORS_CTE} SELECT * FROM errors"

COUNTER_RATES = f"""
WITH {_TICK_CTES}
SELECT {SERIES_KEY}, tick, rate, increase_5m, increase_1m
FROM rates WHERE regexp_matches(metric_name, '(_total|_bucket|_Count|numRecordsIn|numRecordsOut)$')"""

TOPIC_THROUGHPUT = f"""
WITH {_TICK_CTES}
SELECT cluster_name, coalesce(labels['topic'], '') AS topic, tick,
    sum(rate) FILTER (labels['name'] = 'MessagesInPerSec') AS messages_per_second,
    sum(rate) FILTER (labels['name'] = 'BytesInPerSec') AS bytes_per_second,
    bytes_per_second / nullif(messages_per_second, 0) AS bytes_per_message
FROM rates
WHERE metric_name = 'kafka_server_BrokerTopicMetrics_Count' AND labels['name'] IN ('MessagesInPerSec', 'BytesInPerSec')
GROUP BY cluster_name, topic, tick"""

OPERATOR_RATES = f"""
WITH {_TICK_CTES}
SELECT cluster_name, coalesce(labels['operator_name'], '') AS operator_name, tick,
    sum(rate) FILTER (metric_name LIKE '%In') AS records_in, sum(rate) FILTER (metric_name LIKE '%Out') AS records_out,
    count(DISTINCT instance) AS worker_count
FROM rates WHERE regexp_full_match(metric_name, 'flink_taskmanager_job_task_operator_numRecords(In|Out)')
GROUP BY ALL"""

GAUGE_SUMS = f"""
WITH {_TICK_CTES}
SELECT panel, cluster_name, coalesce(CASE panel WHEN 'consumer_lag' THEN labels['task_name'] END, '') AS task_name,
    tick, sum(value) AS total, count(*) AS series_count
FROM (
    SELECT *, CASE
        WHEN metric_name = 'flink_taskmanager_Status_JVM_Memory_Heap_Used' THEN 'heap_used'
        WHEN metric_name = 'flink_taskmanager_Status_JVM_Memory_Heap_Max' THEN 'heap_max'
        WHEN metric_name = 'flink_taskmanager_job_task_operator_KafkaSourceReader_KafkaConsumer_records_lag_max'
            AND contains(labels['job_name'], 'Trip_Metrics_Job') THEN 'consumer_lag' END AS panel
    FROM gauges)
WHERE panel IS NOT NULL GROUP BY ALL"""

TARGET_HEALTH = f"""
SELECT cluster_name, job, instance, count(*) AS sample_count, count(*) FILTER (value <> 0) / count(*) AS up_share,
    count(*) FILTER (value = 0 AND earlier IS DISTINCT FROM 0) AS outages, max(sampled_at) AS last_seen,
    CASE WHEN max(sampled_at) + INTERVAL 5 MINUTE > (SELECT max(sampled_at) FROM {SAMPLES})
        THEN arg_max(value, sampled_at) END AS current_value
FROM (
    SELECT cluster_name, job, instance, sampled_at, max(sample_value) AS value,
        lag(max(sample_value)) OVER (PARTITION BY cluster_name, job, instance ORDER BY sampled_at) AS earlier
    FROM {SAMPLES}
    WHERE metric_name = 'up' AND isfinite(sample_value) AND regexp_full_match(job, 'kafka|flink-.*|trip-api')
    GROUP BY cluster_name, job, instance, sampled_at)
GROUP BY cluster_name, job, instance"""

CHECKPOINT_FAILURES = f"""
SELECT cluster_name, date_trunc('hour', sampled_at) AS hour_start,
    coalesce(sum(rise) FILTER (contains(metric_name, 'Completed')), 0) AS completed,
    coalesce(sum(rise) FILTER (contains(metric_name, 'Failed')), 0) AS failed,
    failed / nullif(completed + failed, 0) AS failure_rate, coalesce(round(failure_rate, 9) > 0.05, false) AS breached
FROM {COUNTER_READINGS}
WHERE rise IS NOT NULL AND regexp_full_match(metric_name, 'flink_jobmanager_job_numberOf(Completed|Failed)Checkpoints')
GROUP BY cluster_name, hour_start"""

MEMORY_GROWTH = f"""
SELECT cluster_name, instance, count(*) AS sample_count, arg_max(value, sampled_at) AS last_bytes,
    regr_slope(value, age) AS bytes_per_hour, regr_intercept(value, age) + 24 * bytes_per_hour AS projected_bytes
FROM (
    SELECT cluster_name, instance, sampled_at, max(sample_value) AS value,
        {seconds_between("max(sampled_at) OVER (PARTITION BY cluster_name, instance)", "sampled_at")} / 3600 AS age
    FROM {SAMPLES} WHERE metric_name = 'redis_memory_used_bytes' AND isfinite(sample_value)
    GROUP BY cluster_name, instance, sampled_at)
GROUP BY cluster_name, instance HAVING count(*) > 1"""

SAMPLE_SUMMARIES = f"""
SELECT {SERIES_KEY}, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS interval_start, count(*) AS reading_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value, arg_max(value, sampled_at) AS end_value
FROM {COUNTER_READINGS} GROUP BY ALL"""

ALERT_HISTORY = f"""
WITH {_TICK_CTES}, {_QUANTILE_CTES}, {_ERRORS_CTE},
down_rules (job, alert_name, hold) AS (
    VALUES ('trip-api', 'APIDown', 30), ('kafka', 'KafkaDown', 30),
        ('flink-jobmanager', 'FlinkJobManagerDown', 60), ('flink-taskmanager', 'FlinkTaskManagerDown', 60)),
holding AS (
    SELECT alert_name, hold, cluster_name, instance, tick
    FROM gauges JOIN down_rules USING (job) WHERE metric_name = 'up' AND round(value, 9) = 0
    UNION SELECT 'HighConsumerLag', 120, cluster_name, instance, tick
    FROM gauges WHERE metric_name = 'kafka_consumer_lag_sum' AND labels['topic'] = 'events' AND round(value, 9) > 1000
    UNION SELECT 'LowThroughput', 300, cluster_name, instance, tick
    FROM rates WHERE metric_name = 'kafka_server_brokertopicmetrics_messagesinpersec_total'
        AND labels['topic'] = 'events' AND round(rate, 9) < 1
    UNION SELECT 'APIHighLatency', 180, cluster_name, instance, tick FROM quantiles WHERE round(p95, 9) > 1
    UNION SELECT 'HighErrorRate', 120, cluster_name, instance, tick FROM errors WHERE breached)
SELECT alert_name, cluster_name, instance, min(tick) AS pending_at, min(tick) + to_seconds(hold) AS firing_at,
    max(tick) + INTERVAL 15 SECOND AS resolved_at,
    CASE WHEN alert_name LIKE '%Down' THEN 'critical' ELSE 'warning' END AS severity
FROM (
    SELECT *,
        epoch(tick) - 15 * row_number() OVER (PARTITION BY alert_name, cluster_name, instance ORDER BY tick) AS run
    FROM holding)
GROUP BY alert_name, hold, cluster_name, instance, run HAVING max(tick) >= min(tick) + to_seconds(hold)"""

ALERT_GROUPS = f"""
SELECT alert_name, cluster_name, service, sum(posts)::BIGINT AS post_count, count(*) AS alert_count,
    count(*) - count(ends_at) AS open_count, array_to_string(list_sort(list(DISTINCT instance)), ',') AS instances,
    min(starts_at) AS first_start, max(starts_at) AS last_start,
    coalesce(sum({seconds_between("starts_at", "ends_at")}) FILTER (ends_at > starts_at), 0) AS firing_seconds
FROM (
    SELECT alert_name, coalesce(cluster_name, '') AS cluster_name, coalesce(service, '') AS service,
        coalesce(instance, '') AS instance, starts_at, max(ends_at) AS ends_at, count(*) AS posts
    FROM {with_utc_timestamps("alert_posts", "starts_at", "ends_at")} GROUP BY ALL)
GROUP BY alert_name, cluster_name, service"""
