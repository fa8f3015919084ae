"""Shared DuckDB SQL fragments."""

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
TRIP_FIELDS = "trip_id, region_id, event_time, fare, duration, distance"

IS_VALID_TRIP = f"""
    length(trip_id) <= 50 AND NOT regexp_full_match(trip_id, '{WHITESPACE_PATTERN}*') AND event_time IS NOT NULL
    AND region_id BETWEEN 1 AND 100 AND fare BETWEEN 0 AND 1000
    AND duration BETWEEN 60 AND 7200 AND distance BETWEEN 0.1::DOUBLE AND 200"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def with_utc_timestamps(table: str, *timestamp_cols: str) -> str:
    """Return a subquery over ``table`` with the given columns converted to naive UTC timestamps."""
    return f"(SELECT * REPLACE ({', '.join(f'{to_utc(col)} AS {col}' for col in timestamp_cols)}) FROM {table})"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds between two timestamps, with microsecond precision."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def parse_strict_json_object(text: str) -> str:
    """Return SQL that parses a strict JSON object, yielding NULL for anything else.

    The extra checks reject NaN and trailing commas, which DuckDB would otherwise accept.
    """
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]') THEN TRY_CAST({text} AS JSON) END"""


def prepare_trips(trips: str) -> str:
    """Return a subquery that drops null event times, normalizes region IDs and nulls non-finite measures."""
    return f"""(
    SELECT * REPLACE (
        CASE WHEN region_id IS NULL THEN -1 ELSE least(greatest(abs(region_id::HUGEINT), 1), 100) END::BIGINT
            AS region_id,
        CASE WHEN isfinite(fare) THEN fare END AS fare,
        CASE WHEN isfinite(distance) THEN distance END AS distance)
    FROM {trips} WHERE event_time IS NOT NULL)"""


def nearest_rank_percentile(column: str, percentile: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile: the non-null value at ascending rank ceil(p * n)."""
    return f"list_sort(list({column}), 'ASC', 'NULLS LAST')[(count({column}) * {percentile} + 99) // 100]"


METRIC_AGGREGATES = f"""
    count(*) AS trip_count,
    coalesce(sum(fare), 0) / count(*) AS avg_fare,
    coalesce(sum(distance), 0) AS total_distance,
    coalesce(sum(duration), 0) / count(*) AS avg_duration,
    coalesce({nearest_rank_percentile("duration", 50)}, 0)::DOUBLE AS p50_duration,
    coalesce({nearest_rank_percentile("duration", 95)}, 0)::DOUBLE AS p95_duration"""


def minute_metrics(trips: str) -> str:
    """Return a query that aggregates trip metrics by region and one-minute window."""
    return f"""
SELECT region_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end, {METRIC_AGGREGATES}
FROM (SELECT *, date_trunc('minute', event_time) AS window_start FROM {prepare_trips(trips)})
GROUP BY region_id, window_start"""


def parse_messages(
    messages: str, payload_col: str = "payload", unknown_fields_matter: bool = True
) -> str:
    """Return a subquery that adds the streaming job's parse status and the six trip fields to each message."""

    def parse_number(name: str, quoted_pattern: str) -> str:
        return f"""CASE WHEN json_type(doc, '{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(doc ->> '{name}', '{quoted_pattern}') THEN TRY_CAST(doc ->> '{name}' AS DOUBLE) END"""

    field_names = TRIP_FIELDS.split(", ")
    integer_pattern = r"[+-]?\d+"
    has_bad_type = " OR ".join(
        f"(read_{n} IS NULL AND (doc ->> '{n}') IS NOT NULL)"
        for n in field_names
        if n != "event_time"
    )
    return rf"""(
    SELECT *, {", ".join(f"CASE WHEN status = 'ok' THEN read_{name} END AS {name}" for name in field_names)}
    FROM (
        SELECT *,
            CASE WHEN json_type(doc, 'trip_id') NOT IN ('ARRAY', 'OBJECT') THEN doc ->> 'trip_id' END AS read_trip_id,
            TRY_CAST(trunc({parse_number("region_id", integer_pattern)}) AS INTEGER)::BIGINT AS read_region_id,
            TRY_CAST(trunc({parse_number("duration", integer_pattern)}) AS INTEGER) AS read_duration,
            {parse_number("fare", DECIMAL_PATTERN)} AS read_fare,
            {parse_number("distance", DECIMAL_PATTERN)} AS read_distance,
            TRY_CAST(left(regexp_extract(doc ->> 'event_time', '^({DATE_PATTERN}T{TIME_PATTERN}(\.\d+)?)(\+00:00)?Z?$', 1), 26)
                AS TIMESTAMP) AS read_event_time,
            CASE WHEN regexp_full_match(coalesce({payload_col}, ''), '[\t-\r ]*') THEN 'blank'
                 WHEN doc IS NULL THEN 'malformed'
                 WHEN {unknown_fields_matter} AND NOT list_has_all({field_names}, json_keys(doc)) THEN 'unknown_field'
                 WHEN {has_bad_type} THEN 'bad_type'
                 WHEN read_trip_id IS NULL OR read_region_id IS NULL THEN 'missing_key'
                 WHEN read_event_time IS NULL THEN 'bad_time'
                 ELSE 'ok' END AS status
        FROM (SELECT *, {parse_strict_json_object(payload_col)} AS doc FROM {messages})))"""


EVENTS = with_utc_timestamps("trip_events", "logged_at", "event_time")
VALID_EVENTS = f"(SELECT * FROM {EVENTS} WHERE {IS_VALID_TRIP})"
MESSAGES = with_utc_timestamps("trip_messages", "logged_at")
PARSED_MESSAGES = parse_messages(MESSAGES)
MESSAGE_TRIPS = (
    f"(SELECT logged_at, {TRIP_FIELDS} FROM {PARSED_MESSAGES} WHERE status = 'ok')"
)

EVENTS_WITH_DROP_FLAG = f"""(
    SELECT *, coalesce(date_trunc('minute', event_time) + INTERVAL 6 MINUTE <= high_mark, false) AS dropped
    FROM (
        SELECT *, max(event_time) OVER (
            PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS high_mark
        FROM {EVENTS} WHERE event_time IS NOT NULL))"""

SAMPLES = with_utc_timestamps("metric_samples", "sampled_at")
SERIES_KEY = "metric_name, cluster_name, job, instance, label_text"
COUNTER_READINGS = f"""(
    SELECT *, lag(sampled_at) OVER series AS previous_at,
        CASE WHEN value < lag(value) OVER series THEN value ELSE value - lag(value) OVER series END AS rise
    FROM (
        SELECT {SERIES_KEY}, sampled_at, any_value(labels) AS labels, max(sample_value) AS value
        FROM (
            SELECT *, coalesce(array_to_string(
                [pair.key || '=' || coalesce(pair.value, '') FOR pair IN list_sort(map_entries(labels))], ','
            ), '') AS label_text
            FROM {SAMPLES} WHERE isfinite(sample_value))
        GROUP BY ALL)
    WINDOW series AS (PARTITION BY {SERIES_KEY} ORDER BY sampled_at))"""
