"""The main streaming job: read trip messages and write closed one-minute windows and dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridemeter.functions.times import MINUTE, floor_time
from ridemeter.ingest.dead_letters import build_dead_letters
from ridemeter.ingest.messages import parse_accepted_trips, get_rejected_messages
from ridemeter.metrics.lateness import ALLOWED_LATENESS
from ridemeter.metrics.windows import prepare_trips, aggregate_metrics, with_window_end
from ridemeter.operators.evaluation import ensure_parallelism
from ridemeter.serving.store import MetricsStore, encode_windows
from ridemeter.sources.files import Location
from ridemeter.sources.topics import Topic, open_topic
from ridemeter.streaming.runtime import BatchId, StreamJob, await_all, start_query


class WindowMetricsJob(StreamJob):
    """Upsert each region's one-minute window into the store once the watermark passes the window end.

    The watermark advances between micro-batches, so trips in the same batch never make each other
    late. Trips for a window closed by an earlier batch are dropped.
    """

    def __init__(
        self,
        store: MetricsStore,
        state_dir: str,
        allowed_lateness: int = ALLOWED_LATENESS,
    ):
        super().__init__(store, state_dir)
        self._allowance = allowed_lateness

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Spark's watermark starts at the epoch, so clamp earlier event times or even the first batch would drop them.
        clamped_event_time = F.greatest("event_time", F.timestamp_seconds(F.lit(0)))
        minute_groups = (
            prepare_trips(parse_accepted_trips(stream))
            .withColumns(
                {
                    "progress": clamped_event_time,
                    "window_start": floor_time("event_time", MINUTE),
                }
            )
            .withWatermark("progress", f"{self._allowance} seconds")
            .groupBy("window_start", "region_id", F.window("progress", "1 minute"))
        )
        return with_window_end(aggregate_metrics(minute_groups), MINUTE)

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.output.upsert(encode_windows(batch_df), batch_id.number)

    def result(self) -> DataFrame:
        return self.output.read_windows()


def stream_backlog(source: Topic) -> DataFrame:
    """Stream the backlog for an ``availableNow`` run. Its size is known, so small inputs are repartitioned."""
    return ensure_parallelism(source.read_stream(), like=source.read())


def start_dead_letter_query(
    messages: DataFrame, target: Topic, state_dir: str, every: int | None = None
) -> StreamingQuery:
    """Start a query that wraps each rejected message in a dead-letter envelope and writes it to ``target``."""
    dead_letters = build_dead_letters(get_rejected_messages(messages))
    return start_query(
        messages.sparkSession, target.stream_writer(dead_letters), state_dir, every
    )


def run_trip_metrics(
    spark: SparkSession,
    source: str,
    store_path: str,
    dead_letter_uri: str,
    state_dir: str,
    every: int | None = None,
) -> MetricsStore:
    """Run the metrics and dead-letter queries on the ``source`` topic, resuming from ``state_dir``.

    The queries use separate checkpoints, so a slow dead-letter sink never blocks the metrics.
    """
    messages = (
        stream_backlog(open_topic(spark, source))
        if every is None
        else open_topic(spark, source).read_stream()
    )
    # Create the directory up front so lookups find an empty store, not a missing one, before the first window closes.
    Location(spark, store_path).make_folder()
    store = MetricsStore(spark, store_path)
    queries = [WindowMetricsJob(store, f"{state_dir}/windows").start(messages, every)]
    try:
        dead_letter_topic = open_topic(spark, dead_letter_uri, "envelope")
        queries.append(
            start_dead_letter_query(
                messages, dead_letter_topic, f"{state_dir}/dead_letters", every
            )
        )
    except BaseException:
        queries[0].stop()
        raise
    await_all(*queries)
    return store
