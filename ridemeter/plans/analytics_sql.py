"""DuckDB reference queries for the business reports."""

from ridemeter.plans.shared_sql import (
    EVENTS,
    VALID_EVENTS,
    prepare_trips,
    nearest_rank_percentile,
)

REGION_DISTRIBUTION = """
SELECT region_id, count(*) AS trip_count, 100 * count(*) / sum(count(*)) OVER () AS trip_pct
FROM trip_events GROUP BY region_id"""

MEASURE_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{measure}' AS measure, count(value) AS value_count, count(*) - count(value) AS missing_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM (SELECT event_time, CASE WHEN isfinite({measure}::DOUBLE) THEN {measure}::DOUBLE END AS value FROM {EVENTS})"""
    for measure in ("fare", "duration", "distance")
)

MEASURE_HISTOGRAMS = f"""
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY region_id, measure) AS share,
    sum(trip_count) OVER (PARTITION BY region_id, measure ORDER BY bin_start)
        / sum(trip_count) OVER (PARTITION BY region_id, measure) AS cumulative_share
FROM (
    SELECT region_id, measure, bin_start::INTEGER AS bin_start, count(*) AS trip_count
    FROM (
        SELECT region_id, unnest(['fare', 'duration', 'distance']) AS measure,
            unnest([floor(fare / 5) * 5, duration // 300 * 300, floor(distance / 2) * 2]) AS bin_start
        FROM {VALID_EVENTS})
    GROUP BY ALL)"""

DAILY_REVENUE = f"""
SELECT event_time::DATE AS event_date, dimension, coalesce(member, 'unknown') AS member, count(*) AS trip_count,
    sum(fare) AS revenue, avg(fare) AS avg_fare, sum(fare) / sum(distance) AS revenue_per_km
FROM (
    SELECT *, unnest(['total', 'region', 'vehicle_type', 'payment_method']) AS dimension,
        unnest(['all', region_id::VARCHAR, vehicle_type, payment_method]) AS member
    FROM (
        FROM {VALID_EVENTS}
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY logged_at, log_partition, log_offset) = 1))
GROUP BY ALL"""

_HOURLY = f"""(
    SELECT region_id, date_trunc('hour', event_time) AS hour_start, count(*) AS trip_count, sum(fare) AS fare
    FROM {VALID_EVENTS} GROUP BY ALL)"""

FARE_TREND = f"""
SELECT *, avg_fare / nullif(network_avg_fare, 0) AS fare_index
FROM (
    SELECT region_id, hour_start, trip_count, fare / trip_count AS avg_fare,
        sum(fare) OVER recent / sum(trip_count) OVER recent AS trailing_avg_fare,
        sum(fare) OVER network / sum(trip_count) OVER network AS network_avg_fare
    FROM {_HOURLY}
    WINDOW recent AS (PARTITION BY region_id ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING),
        network AS (PARTITION BY hour_start))"""

HOURLY_RANKING = f"""
WITH ranked AS (
    SELECT hour_start,
        row_number() OVER (PARTITION BY hour_start ORDER BY trip_count DESC, region_id)::INTEGER AS region_rank,
        region_id, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY hour_start) AS hour_share
    FROM {_HOURLY})
SELECT ranked.*, earlier.region_rank AS previous_rank
FROM ranked LEFT JOIN ranked AS earlier
    ON earlier.region_id = ranked.region_id AND earlier.hour_start + INTERVAL 1 HOUR = ranked.hour_start
WHERE ranked.region_rank <= 10"""

CELL_FLOWS = f"""
SELECT floor(pickup_location.lat * 20)::INTEGER AS from_row, floor(pickup_location.lon * 20)::INTEGER AS from_col,
    floor(dropoff_location.lat * 20)::INTEGER AS to_row, floor(dropoff_location.lon * 20)::INTEGER AS to_col,
    count(*) AS trip_count, avg(distance) AS avg_distance, sum(distance) / (sum(duration) / 3600) AS speed_kmh
FROM {VALID_EVENTS}
WHERE abs(pickup_location.lat) <= 90 AND abs(pickup_location.lon) <= 180
    AND abs(dropoff_location.lat) <= 90 AND abs(dropoff_location.lon) <= 180
GROUP BY ALL"""

FARE_ANOMALIES = f"""
WITH rated AS (SELECT log_partition, log_offset, region_id, fare / distance AS fare_per_km FROM {VALID_EVENTS}),
centred AS (
    SELECT * FROM rated
    JOIN (SELECT region_id, {nearest_rank_percentile("fare_per_km", 50)} AS region_median FROM rated GROUP BY region_id)
    USING (region_id)),
spreads AS (
    SELECT region_id, {nearest_rank_percentile("abs(fare_per_km - region_median)", 50)} AS spread FROM centred GROUP BY region_id)
SELECT centred.*, (fare_per_km - region_median) / (1.4826::DOUBLE * nullif(spread, 0)) AS score
FROM centred JOIN spreads USING (region_id) WHERE abs(score) > 3.5"""

VOLUME_ANOMALIES = f"""
SELECT region_id, window_start, trip_count, list_avg(earlier) AS baseline_mean,
    list_stddev_pop(earlier) AS baseline_stddev
FROM (
    SELECT *, list_resize(coalesce(list(trip_count) OVER (
        PARTITION BY region_id ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), []), 60, 0) AS earlier
    FROM (
        SELECT region_id, date_trunc('minute', event_time) AS window_start, count(*) AS trip_count
        FROM {prepare_trips(EVENTS)} GROUP BY ALL))
WHERE trip_count >= 5 AND trip_count - (baseline_mean + 4 * baseline_stddev) > 1e-9"""

RECENT_ACTIVITY = f"""
SELECT log_partition, log_offset, region_id, count(*) OVER recent AS recent_trips,
    avg(fare) OVER recent AS recent_avg_fare,
    sum(distance) OVER recent / (sum(duration) OVER recent / 3600) AS recent_speed_kmh
FROM {VALID_EVENTS}
WINDOW recent AS (
    PARTITION BY region_id ORDER BY logged_at
    RANGE BETWEEN INTERVAL 15 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)"""
