"""Ingestion queries in DuckDB SQL. Payload formatting is unspecified, so payloads are tested by decoding them."""

from ridemeter.plans.shared_sql import (
    TIME_PATTERN,
    DATE_PATTERN,
    DECIMAL_PATTERN,
    EVENTS,
    IS_VALID_TRIP,
    PARSED_MESSAGES,
    TRIP_FIELDS,
    VALID_EVENTS,
    parse_messages,
    seconds_between,
    parse_strict_json_object,
    strip_whitespace,
    to_utc,
)

_FIELD_NAMES = TRIP_FIELDS.split(", ")
_CSV_CELL_PATTERN = '("([^"]|"")*"|[^,"]*)'
_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _parse_numeric_cell(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN TRY_CAST({expr} AS DOUBLE) END"


def _failed_check_names(checks: dict[str, str]) -> str:
    failures = [
        f"CASE WHEN {check} THEN NULL ELSE '{name}' END"
        for name, check in sorted(checks.items())
    ]
    return f"concat_ws(',', {', '.join(failures)})"


_CSV_CTES = rf"""
lines AS (
    SELECT *, line_no > 1 AND replace(line_text, ' ', '') <> '' AS is_data,
        CASE WHEN regexp_full_match(line_text, '{_CSV_CELL_PATTERN}(,{_CSV_CELL_PATTERN})*') THEN [
            CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line_text || ',', '{_CSV_CELL_PATTERN},', 1)] END AS cells
    FROM trip_csv_lines),
files AS (
    SELECT *, [name FOR name IN {_FIELD_NAMES} IF NOT list_contains(header, name)] AS missing
    FROM (
        SELECT file_name, coalesce(any_value(cells) FILTER (line_no = 1), []) AS header,
            count(*) FILTER (is_data) AS data_lines
        FROM lines GROUP BY file_name)),
texts AS (
    SELECT file_name, line_no, length(fitting[list_position(header, 'trip_id')]) AS raw_length,
        {", ".join(strip_whitespace(f"fitting[list_position(header, '{name}')]") + f" AS {name}" for name in _FIELD_NAMES)}
    FROM (
        SELECT *, CASE WHEN len(cells) = len(header) THEN cells END AS fitting
        FROM lines JOIN files USING (file_name) WHERE is_data AND len(missing) = 0)),
typed AS (
    SELECT file_name, line_no, raw_length, nullif(trip_id, '') AS trip_id,
        TRY_CAST(trunc({_parse_numeric_cell("region_id")}) AS INTEGER)::BIGINT AS region_id,
        TRY_CAST(left(regexp_extract(event_time, '^({DATE_PATTERN}[T ]{TIME_PATTERN}(\.\d+)?)(Z|[+-]\d\d:\d\d)?$', 1), 26)
            AS TIMESTAMP) - coalesce(to_minutes(
                TRY_CAST(regexp_extract(event_time, '([+-])\d\d:\d\d$', 1) || '1' AS INTEGER)
                * (TRY_CAST(regexp_extract(event_time, '[+-](\d\d):\d\d$', 1) AS INTEGER) * 60
                    + TRY_CAST(right(event_time, 2) AS INTEGER))), INTERVAL 0 MINUTE) AS event_time,
        {_parse_numeric_cell("fare")} AS fare,
        TRY_CAST(trunc({_parse_numeric_cell("duration")}) AS INTEGER) AS duration,
        {_parse_numeric_cell("distance")} AS distance
    FROM texts),
checked AS (
    SELECT *, {_failed_check_names({name: f"{name} IS NOT NULL" for name in _FIELD_NAMES})} AS failed_fields,
        coalesce(raw_length <= 50 AND {IS_VALID_TRIP}, false) AS sent
    FROM typed)"""

HEADER_CHECK = f"""
WITH {_CSV_CTES}
SELECT file_name, len(missing) = 0 AS accepted, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    data_lines
FROM files"""

TYPED_LINES = f"WITH {_CSV_CTES} SELECT file_name, line_no, {TRIP_FIELDS}, failed_fields FROM checked"

LINE_OUTCOMES = f"""
WITH {_CSV_CTES}
SELECT file_name, count(line_no) AS total_events, count(*) FILTER (sent) AS sent_events,
    count(*) FILTER (NOT sent) AS failed_events, count(*) FILTER (failed_fields <> '') AS unreadable_events,
    count(*) FILTER (NOT sent AND failed_fields = '') AS invalid_events,
    100 * sent_events / nullif(total_events, 0) AS success_pct
FROM files LEFT JOIN checked USING (file_name) WHERE len(missing) = 0 GROUP BY file_name"""

_RECEIPT_COLUMNS = """file_name, line_no,
    row_number() OVER (PARTITION BY file_name ORDER BY event_time, line_no) AS send_order,
    region_id::VARCHAR AS message_key"""

REPLAYED_LINES = (
    f"WITH {_CSV_CTES} SELECT {_RECEIPT_COLUMNS}, {TRIP_FIELDS} FROM checked WHERE sent"
)

BULK_PUBLISHED_LINES = f"""
WITH {_CSV_CTES}
SELECT {_RECEIPT_COLUMNS}, trip_id, event_time
FROM (SELECT * FROM checked QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 100)
WHERE sent"""

PUBLISHED_TRIPS = f"""
SELECT log_partition, log_offset, region_id::VARCHAR AS message_key,
    replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS event_time_text,
    {strip_whitespace("trip_id")} AS trip_id, region_id, event_time, fare, duration, distance
FROM {VALID_EVENTS}"""

EXPORTED_TRIPS = f"SELECT {TRIP_FIELDS} FROM ({PUBLISHED_TRIPS})"

_PRODUCER_CHECKS = {
    "trip_id": "clean_trip_id IS NOT NULL AND length(trip_id) <= 50",
    "region_id": "region_id BETWEEN 1 AND 100",
    "event_time": "event_time IS NOT NULL",
    "fare": "fare BETWEEN 0 AND 1000",
    "duration": "duration BETWEEN 60 AND 7200",
    "distance": "distance BETWEEN 0.1::DOUBLE AND 200",
}

TRIP_VIOLATIONS = f"""
SELECT log_partition, log_offset, nullif({strip_whitespace("trip_id")}, '') AS clean_trip_id,
    {_failed_check_names(_PRODUCER_CHECKS)} AS violations, violations = '' AS is_valid
FROM trip_events"""


def _check_json_number(
    path: str, minimum: float, maximum: float, multiple_of: float | None = None
) -> str:
    value = f"TRY_CAST(doc ->> '$.{path}' AS DECIMAL(38, 20))"
    multiple_check = f" AND {value} % {multiple_of} = 0" if multiple_of else ""
    return f"json_type(doc, '$.{path}') IN {_NUMBER_TYPES} AND {value} BETWEEN {minimum} AND {maximum}{multiple_check}"


def _check_json_text(name: str, pattern: str) -> str:
    return f"regexp_full_match(doc ->> '{name}', '{pattern}')"


def _check_json_location(name: str) -> str:
    return f"{_check_json_number(f'{name}.lat', -90, 90)} AND {_check_json_number(f'{name}.lon', -180, 180)}"


_OPTIONAL_CHECKS = {
    "pickup_location": _check_json_location("pickup_location"),
    "dropoff_location": _check_json_location("dropoff_location"),
    "driver_id": _check_json_text("driver_id", "driver_[0-9]+"),
    "vehicle_type": _check_json_text("vehicle_type", "economy|premium|luxury|shared"),
    "payment_method": _check_json_text(
        "payment_method", "cash|credit_card|digital_wallet|corporate"
    ),
}
_SCHEMA_CHECKS = {
    "extra_key": f"list_has_all({[*_FIELD_NAMES, *_OPTIONAL_CHECKS]}, json_keys(doc))",
    "trip_id": _check_json_text(
        "trip_id", "trip_[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    ),
    "event_time": _check_json_text(
        "event_time",
        rf"{DATE_PATTERN}T{TIME_PATTERN}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)",
    )
    + " AND TRY_CAST(left(doc ->> 'event_time', 10) AS DATE) IS NOT NULL",
    "region_id": _check_json_number("region_id", 1, 100, 1),
    "fare": _check_json_number("fare", 0, 1000, 0.01),
    "duration": _check_json_number("duration", 60, 86400, 1),
    "distance": _check_json_number("distance", 0.1, 500, 0.1),
    **{
        name: f"json_type(doc, '{name}') IS NULL OR {check}"
        for name, check in _OPTIONAL_CHECKS.items()
    },
}

SUBMISSION_VIOLATIONS = f"""
SELECT submission_id, CASE WHEN doc IS NULL THEN 'json' ELSE {_failed_check_names(_SCHEMA_CHECKS)} END AS violations,
    violations = '' AS is_valid
FROM (SELECT *, {parse_strict_json_object("payload")} AS doc FROM trip_submissions)"""


def _decode_strict(table: str) -> str:
    numeric_fields = ("region_id", "fare", "duration", "distance")
    return rf"""(
    SELECT * FROM (
        SELECT *, CASE WHEN json_type(doc, 'trip_id') = 'VARCHAR' THEN doc ->> 'trip_id' END AS trip_id,
            CASE WHEN regexp_full_match(doc ->> 'event_time', '{DATE_PATTERN}(T{TIME_PATTERN}(\.\d{{1,6}})?Z| {TIME_PATTERN})')
                THEN TRY_CAST(rtrim(doc ->> 'event_time', 'Z') AS TIMESTAMP) END AS event_time,
            {", ".join(_parse_numeric_cell(f"(doc ->> '{name}')") + f" AS {name}" for name in numeric_fields)}
        FROM (SELECT *, {parse_strict_json_object("payload")} AS doc FROM {table}))
    WHERE {IS_VALID_TRIP} AND region_id = trunc(region_id) AND duration = trunc(duration))"""


STRICTLY_DECODED_MESSAGES = f"""
SELECT log_partition, log_offset, {strip_whitespace("trip_id")} AS trip_id, region_id::BIGINT AS region_id, event_time,
    fare, duration::INTEGER AS duration, distance
FROM {_decode_strict("trip_messages")}"""

MESSAGE_STATUSES = (
    f"SELECT log_partition, log_offset, status, {TRIP_FIELDS} FROM {PARSED_MESSAGES}"
)

PROFILE_AGREEMENT = f"""
SELECT stream_ok, model_ok, schema_ok, count(*) AS submission_count,
    count(*) / (SELECT count(*) FROM trip_submissions) AS share, min(submission_id) AS first_submission_id
FROM (
    SELECT submission_id, status = 'ok' AS stream_ok, is_valid AS schema_ok,
        submission_id IN (SELECT submission_id FROM {_decode_strict("trip_submissions")}) AS model_ok
    FROM {parse_messages("trip_submissions")} JOIN ({SUBMISSION_VIOLATIONS}) USING (submission_id))
GROUP BY stream_ok, model_ok, schema_ok"""

UPLOAD_REGION_MATCHES = """
SELECT batch_id, batch_size, len(trip_ids)::INTEGER AS match_count, trip_ids
FROM (
    SELECT batch_id, coalesce(len(events), 0)::INTEGER AS batch_size,
        coalesce([trip.trip_id FOR trip IN events IF trip.region_id = 1], []) AS trip_ids
    FROM trip_batches)"""

ACCEPTED_UPLOAD_TRIPS = f"""
SELECT batch_id, event_no, batch_size, {strip_whitespace("trip_id")} AS trip_id, region_id,
    {to_utc("event_time")} AS event_time, fare, duration, distance
FROM (
    SELECT * FROM (
        SELECT upload, batch_id, generate_subscripts(events, 1)::INTEGER AS event_no,
            len(events)::INTEGER AS batch_size, unnest(events, recursive := true)
        FROM (SELECT *, row_number() OVER () AS upload FROM trip_batches))
    QUALIFY bool_and(coalesce({IS_VALID_TRIP}, false)) OVER (PARTITION BY upload))"""

EARLIEST_TRIPS = f"""
SELECT row_number() OVER (ORDER BY event_time, log_partition, log_offset) AS replay_rank,
    log_partition, log_offset, {TRIP_FIELDS}
FROM {EVENTS} WHERE event_time IS NOT NULL QUALIFY replay_rank <= 100"""

REPLAY_SCHEDULE = f"""
SELECT log_partition, log_offset, event_time, row_number() OVER replay AS send_order,
    coalesce({seconds_between("lag(event_time) OVER replay", "event_time")}, 0) / 10 AS wait_seconds,
    {seconds_between("min(event_time) OVER ()", "event_time")} / 10 AS send_after_seconds
FROM {EVENTS} WHERE event_time IS NOT NULL
WINDOW replay AS (ORDER BY event_time, log_partition, log_offset)"""

ARCHIVED_TRIPS = f"""
WITH copies AS (
    SELECT 'events' AS source, logged_at AS arrived_at, {TRIP_FIELDS} FROM {EVENTS}
    UNION ALL SELECT 'messages', logged_at, {TRIP_FIELDS} FROM {PARSED_MESSAGES} WHERE status = 'ok'
    UNION ALL SELECT 'csv', NULL, {TRIP_FIELDS} FROM ({REPLAYED_LINES})
    UNION ALL SELECT 'batches', NULL, {TRIP_FIELDS} FROM ({ACCEPTED_UPLOAD_TRIPS})
    UNION ALL SELECT 'submissions', {to_utc("received_at")}, doc ->> 'trip_id',
        TRY_CAST(doc ->> 'region_id' AS BIGINT), {to_utc("TRY_CAST(doc ->> 'event_time' AS TIMESTAMPTZ)")},
        TRY_CAST(doc ->> 'fare' AS DOUBLE), TRY_CAST(doc ->> 'duration' AS INTEGER),
        TRY_CAST(doc ->> 'distance' AS DOUBLE)
    FROM (SELECT *, {parse_strict_json_object("payload")} AS doc FROM trip_submissions)
    WHERE submission_id IN (SELECT submission_id FROM ({SUBMISSION_VIOLATIONS}) WHERE is_valid))
SELECT trip_id, event_time::DATE AS event_date, region_id, event_time, fare, duration, distance, source,
    count(*) OVER (PARTITION BY trip_id) AS copy_count
FROM (SELECT * REPLACE ({strip_whitespace("trip_id")} AS trip_id) FROM copies WHERE {IS_VALID_TRIP})
QUALIFY row_number() OVER (
    PARTITION BY trip_id ORDER BY arrived_at NULLS LAST, source, event_time, region_id, fare, duration, distance) = 1"""
