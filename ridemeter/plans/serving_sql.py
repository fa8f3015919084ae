"""Serving store and API queries in DuckDB SQL."""

from ridemeter.plans.shared_sql import (
    EVENTS,
    with_utc_timestamps,
    minute_metrics,
    nearest_rank_percentile,
    seconds_between,
    parse_strict_json_object,
)

_KEY = r"^region:(0|[1-9]\d{0,9}):window:(0|[1-9]\d{0,9})$"
_METRIC_COLUMNS = (
    "trip_count, avg_fare, total_distance, avg_duration, p50_duration, p95_duration"
)


def _extract_json_number(name: str) -> str:
    return f"""CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(doc ->> '{name}' AS DOUBLE) END"""


def _decoded(table: str) -> str:
    return f"""
    SELECT *, make_timestamp(({_extract_json_number("windowStart")} * 1e6)::BIGINT) AS value_start,
        make_timestamp(({_extract_json_number("windowEnd")} * 1e6)::BIGINT) AS value_end,
        {_extract_json_number("tripCount")}::BIGINT AS trip_count, {_extract_json_number("avgFare")} AS avg_fare,
        {_extract_json_number("totalDistance")} AS total_distance, {_extract_json_number("avgDuration")} AS avg_duration,
        {_extract_json_number("p50Duration")} AS p50_duration, {_extract_json_number("p95Duration")} AS p95_duration,
        coalesce(trip_count = {_extract_json_number("tripCount")} AND value_end - value_start IS NOT NULL
            AND {_extract_json_number("regionId")} + avg_fare + total_distance + avg_duration IS NOT NULL, false) AS readable
    FROM (SELECT *, {parse_strict_json_object("store_value")} AS doc FROM {table}) WHERE region_id IS NOT NULL"""


_STORE_CTES = f"""
writes AS (
    SELECT *, TRY_CAST(regexp_extract(store_key, '{_KEY}', 1) AS BIGINT) AS region_id,
        make_timestamp(TRY_CAST(regexp_extract(store_key, '{_KEY}', 2) AS BIGINT) * 1000000) AS window_start
    FROM {with_utc_timestamps("store_writes", "written_at")}),
stored AS (
    SELECT *, count(*) OVER (PARTITION BY store_key) AS write_count
    FROM writes QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY written_at DESC, write_id DESC) = 1),
decoded AS ({_decoded("stored")}),
entries AS (SELECT * FROM decoded WHERE readable)"""

MERGED_STORE = f"""
WITH {_STORE_CTES},
fresh AS (
    SELECT 'region:' || region_id || ':window:' || epoch(window_start)::BIGINT AS store_key, trip_count, avg_fare
    FROM ({minute_metrics(EVENTS)}))
SELECT store_key,
    CASE WHEN trip_count IS NULL THEN 'kept' WHEN write_id IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome,
    store_value AS previous_value, trip_count, avg_fare
FROM stored FULL JOIN fresh USING (store_key)"""

CURRENT_ENTRIES = f"""
WITH {_STORE_CTES}
SELECT region_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, {_METRIC_COLUMNS}, written_at, write_count
FROM entries"""

KEY_EXPIRY = f"""
WITH {_STORE_CTES}
SELECT store_key, written_at, expires_at, coalesce(expires_at <= max(written_at) OVER (), false) AS expired
FROM (SELECT *, CASE WHEN region_id IS NOT NULL THEN written_at + INTERVAL 1 HOUR END AS expires_at FROM stored)"""

WRITE_DELAY_BY_HOUR = f"""
WITH {_STORE_CTES}
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS window_count,
    count(*) FILTER (rewritten) AS rewritten_count, count(*) FILTER (ms <= 3000) / count(*) AS within_target_share,
    {nearest_rank_percentile("ms", 50)} AS p50_ms, {nearest_rank_percentile("ms", 95)} AS p95_ms, max(ms) AS max_ms
FROM (
    SELECT window_start, count(*) > 1 AS rewritten,
        epoch_us(min(written_at)) // 1000 - epoch_ms(window_start + INTERVAL 6 MINUTE) AS ms
    FROM writes WHERE region_id IS NOT NULL GROUP BY region_id, window_start)
GROUP BY hour_start"""

LATEST_METRICS = f"""
WITH {_STORE_CTES},
newest AS (SELECT * FROM decoded QUALIFY window_start = max(window_start) OVER (PARTITION BY region_id))
SELECT region_id,
    CASE WHEN readable THEN 200 WHEN region_id IN (SELECT region_id FROM newest WHERE store_value <> '') THEN 500
        ELSE 404 END AS status,
    value_start AS window_start, value_end AS window_end, {_METRIC_COLUMNS}
FROM range(1, 101) AS regions (region_id) LEFT JOIN (FROM newest WHERE readable) USING (region_id)"""

TOP_REGIONS = f"""
WITH {_STORE_CTES}
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, region_id)::INTEGER AS region_rank,
    region_id, window_start, metric_value
FROM (
    SELECT region_id, window_start, unnest(['trip_count', 'avg_fare', 'total_distance']) AS metric,
        unnest([trip_count, avg_fare, total_distance]) AS metric_value
    FROM (FROM entries QUALIFY window_start = max(window_start) OVER (PARTITION BY region_id)))
QUALIFY region_rank <= 10"""

REGION_TIMELINE = f"""
WITH {_STORE_CTES},
grid AS (
    SELECT region_id, newest - to_minutes(unnest(range(60))) AS window_start
    FROM (SELECT DISTINCT region_id, max(window_start) OVER () AS newest FROM entries))
SELECT region_id, window_start, write_id IS NOT NULL AS has_entry,
    {", ".join(f"CASE WHEN write_id IS NULL THEN 0 ELSE {name} END AS {name}" for name in _METRIC_COLUMNS.split(", "))}
FROM grid LEFT JOIN entries USING (region_id, window_start)
QUALIFY count(write_id) OVER (PARTITION BY region_id) > 0"""

PREVIOUS_WINDOW = f"""
WITH {_STORE_CTES}
SELECT region_id, bucket AS window_start, bucket + INTERVAL 5 MINUTE AS window_end, count(*) AS minute_count,
    sum(trips)::BIGINT AS trip_count, coalesce(sum(avg_fare * trips) / nullif(sum(trips), 0), 0) AS avg_fare,
    sum(total_distance) AS total_distance,
    coalesce(sum(avg_duration * trips) / nullif(sum(trips), 0), 0) AS avg_duration
FROM (
    SELECT *, trip_count AS trips, time_bucket(INTERVAL 5 MINUTE, window_start) AS bucket
    FROM entries QUALIFY bucket + INTERVAL 5 MINUTE = max(bucket) OVER ())
GROUP BY region_id, bucket"""

_REQUESTS = f"""(
    SELECT DISTINCT *, split_part(request_url, '?', 1) AS path FROM {with_utc_timestamps("api_requests", "requested_at")})"""

REPLAYED_LOOKUPS = rf"""
WITH {_STORE_CTES},
lookups AS (
    SELECT request_id, requested_at, TRY_CAST(split_part(path, '/', 4) AS BIGINT) AS region_id,
        coalesce([pair FOR pair IN string_split(request_url[length(path) + 2:], '&')
            IF starts_with(pair, 'window=')][-1] <> 'window=1m', false) AS bad_window
    FROM {_REQUESTS} WHERE regexp_full_match(path, '/metrics/region/\d{{1,10}}'))
SELECT request_id, lookups.region_id,
    CASE WHEN bad_window THEN 'bad_window' WHEN write_id IS NULL THEN 'not_found' ELSE 'found' END AS outcome,
    write_id, window_start, {seconds_between("window_start + INTERVAL 1 MINUTE", "requested_at")} AS staleness_seconds
FROM lookups LEFT JOIN writes ON writes.region_id = lookups.region_id AND written_at <= requested_at AND NOT bad_window
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC, written_at DESC, write_id DESC) = 1"""


def _extract_query_param(name: str, default: str) -> str:
    return f"coalesce([pair[{len(name) + 2}:] FOR pair IN pairs IF starts_with(pair, '{name}=')][-1], '{default}')"


ANSWERED_REQUESTS = rf"""
WITH {_STORE_CTES},
versions AS (
    SELECT *, lead(written_at) OVER (PARTITION BY store_key ORDER BY written_at, write_id) AS replaced_at
    FROM ({_decoded("writes")})),
asked AS (
    SELECT request_id, requested_at, TRY_CAST(split_part(path, '/', 4) AS BIGINT) AS wanted_region,
        CASE {_extract_query_param("window", "1m")} WHEN '1m' THEN 1 WHEN '5m' THEN 5 WHEN '1h' THEN 60 END AS minutes,
        CASE WHEN wanted_region IS NULL THEN {_extract_query_param("metric", "trip_count")} END AS metric,
        CASE WHEN wanted_region IS NULL THEN {_extract_query_param("limit", "10")} ELSE {_extract_query_param("hours", "1")} END AS amount
    FROM (SELECT *, string_split(request_url[length(path) + 2:], '&') AS pairs FROM {_REQUESTS})
    WHERE regexp_full_match(path, '/metrics/(regions/top|timeline/\d{{1,10}})')
        AND minutes IS NOT NULL AND regexp_full_match(amount, '\d{{1,4}}')
        AND coalesce(metric IN ('trip_count', 'avg_fare', 'total_distance'), true)),
combined AS (
    SELECT request_id, requested_at, metric, TRY_CAST(amount AS INTEGER) AS amount, region_id,
        time_bucket(to_minutes(minutes), window_start) AS bucket, sum(trip_count)::BIGINT AS trips,
        coalesce(sum(avg_fare * trip_count) / nullif(trips, 0), 0) AS fare, sum(total_distance) AS distance,
        coalesce(sum(avg_duration * trip_count) / nullif(trips, 0), 0) AS duration
    FROM asked JOIN versions ON written_at <= requested_at AND requested_at < coalesce(replaced_at, 'infinity')
    WHERE readable AND region_id = coalesce(wanted_region, region_id)
    GROUP BY request_id, requested_at, metric, amount, region_id, bucket),
returned AS (
    SELECT *, CASE metric WHEN 'trip_count' THEN trips WHEN 'avg_fare' THEN fare
        WHEN 'total_distance' THEN distance END AS ranked
    FROM combined
    QUALIFY CASE WHEN metric IS NULL THEN bucket >= requested_at - to_hours(amount) AND bucket < requested_at
        ELSE bucket = max(bucket) OVER (PARTITION BY request_id, region_id) END)
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(ranked, 9) DESC, region_id, bucket)::INTEGER AS position,
    region_id, bucket AS window_start, trips AS trip_count, fare AS avg_fare, distance AS total_distance,
    duration AS avg_duration
FROM returned QUALIFY metric IS NULL OR position <= amount"""

ENDPOINT_LATENCY = f"""
SELECT endpoint, date_trunc('hour', requested_at) AS hour_start, count(*) AS request_count, count(ms) AS timed_count,
    avg(ms) AS avg_ms, {nearest_rank_percentile("ms", 50)} AS p50_ms, {nearest_rank_percentile("ms", 95)} AS p95_ms,
    count(*) FILTER (ms >= CASE endpoint WHEN 'health' THEN 200 ELSE 100 END) AS slow_count
FROM (
    SELECT requested_at, CASE WHEN isfinite(response_ms) THEN response_ms END AS ms,
        CASE WHEN path = '/health' THEN 'health' WHEN path = '/metrics' THEN 'scrape'
            WHEN path = '/metrics/regions/top' THEN 'top' WHEN path LIKE '/metrics/region/%' THEN 'region'
            WHEN path LIKE '/metrics/timeline/%' THEN 'timeline' ELSE 'other' END AS endpoint
    FROM {_REQUESTS})
GROUP BY endpoint, hour_start"""

HOT_URLS = f"""
SELECT request_url, count(*) AS estimated_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM {_REQUESTS} GROUP BY request_url QUALIFY estimated_requests * 100 >= total_requests"""
