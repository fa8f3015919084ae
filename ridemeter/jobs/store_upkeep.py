"""Maintenance jobs that upsert, rebuild, compact and expire stored metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.times import utc_date
from ridemeter.functions.trips import LOG_POSITION
from ridemeter.ingest.messages import OK, parse_messages
from ridemeter.metrics import windows
from ridemeter.operators.evaluation import run_concurrently
from ridemeter.serving import store
from ridemeter.serving.store import WINDOW_LAYOUT, MetricsStore, open_window_table
from ridemeter.sources.layout import EVENT_DATE
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialize, materialized


def merge_window_metrics(trips: DataFrame, metrics_store: MetricsStore) -> DataFrame:
    """Upsert per-minute metrics for ``trips`` and return the merged store with each key's ``outcome``.

    The upsert reads only the affected date partitions and writes only changed values.
    """
    updates = materialize(
        store.encode_windows(windows.window_metrics(trips), "trip_count", "avg_fare")
    )
    existing = metrics_store.read(updates).select(
        "store_key", F.col("store_value").alias("previous_value")
    )
    updates_with_previous = materialize(updates.join(existing, "store_key", "left"))
    metrics_store.upsert(
        updates_with_previous.filter("store_value is distinct from previous_value")
    )
    outcome = (
        F.when(F.col("trip_count").isNull(), "kept")
        .when(F.col("previous_value").isNull(), "inserted")
        .otherwise("replaced")
    )
    previous_value = F.when(outcome == "kept", F.col("store_value")).otherwise(
        F.col("previous_value")
    )
    merged = metrics_store.read().join(
        updates_with_previous.drop("store_value"), "store_key", "left"
    )
    return merged.select(
        "store_key",
        outcome.alias("outcome"),
        previous_value.alias("previous_value"),
        "store_value",
        "trip_count",
        "avg_fare",
    )


def rebuild_history(
    messages: DataFrame, target_path: str, rejects_path: str
) -> DataFrame:
    """Recompute per-minute metrics from a full message log, including late trips, and return the history.

    Only the date partitions covered by the log are overwritten in ``target_path``. Rejected messages
    are written to ``rejects_path``. The log is read once, so both outputs reflect the same messages.
    """
    spark = messages.sparkSession
    history = open_window_table(
        spark, target_path, f"{EVENT_DATE} date, {windows.WINDOW_SCHEMA}"
    )
    rejected_record = F.when(
        F.col("status") != OK, F.struct(*LOG_POSITION, "logged_at", "payload", "status")
    )
    # Each rejected message forms its own group, so it is preserved when the trips are aggregated.
    parsed = windows.with_cleaned_values(parse_messages(messages)).withColumn(
        "reject", rejected_record
    )
    with materialized(
        windows.merge_partials(windows.aggregate_partials(parsed), ["reject"])
    ) as aggregated:
        metrics = windows.finalize_window_metrics(aggregated.filter("reject is null"))
        run_concurrently(
            spark,
            lambda: history.merge(
                metrics.withColumn(EVENT_DATE, utc_date("window_start")),
                scope=[EVENT_DATE],
            ),
            lambda: RunStore(spark, rejects_path).write(
                aggregated.filter("reject is not null").select("reject.*")
            ),
        )
    return history.read()


def compact_writes(writes: DataFrame, target_path: str, rejects_path: str) -> DataFrame:
    """Compact a write log into a typed table at ``target_path`` that supports all lookups, and return it.

    Records with unrecognized keys or unparseable values are written to ``rejects_path``.
    """
    spark = writes.sparkSession
    raw_if_invalid = F.when(F.col("problem").isNotNull(), F.col("store_value"))
    with materialized(
        store.decode_latest_writes(writes).withColumn("store_value", raw_if_invalid)
    ) as decoded:
        entries, _ = run_concurrently(
            spark,
            lambda: RunStore(spark, target_path).write(
                store.extract_entries(decoded), WINDOW_LAYOUT
            ),
            lambda: RunStore(spark, rejects_path).write(
                decoded.filter("problem is not null").drop("value")
            ),
        )
    return entries


def expire_windows(
    metrics_store: MetricsStore,
    ttl_seconds: int = store.TTL_SECONDS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Remove windows not written within ``ttl_seconds`` and return the expiry status of every key.

    Unexpired keys are written as the store's next run. If nothing has expired, nothing is written.
    """
    if ttl_seconds <= 0:
        raise ValueError(f"ttl_seconds must be positive, but is {ttl_seconds}")
    value_if_unexpired = F.when(~F.col("expired"), F.col("store_value"))
    expiry_status = materialize(
        store.with_expiry(metrics_store.read(), ttl_seconds, as_of).withColumn(
            "store_value", value_if_unexpired
        )
    )
    if not expiry_status.filter("expired").isEmpty():
        metrics_store.replace(expiry_status.filter("not expired"))
    return expiry_status.select("store_key", "written_at", "expires_at", "expired")
