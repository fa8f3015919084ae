"""Build responses to logged API requests from the metrics store's version history."""

from pyspark.sql import DataFrame

from ridemeter.operators.evaluation import ensure_parallelism, run_concurrently
from ridemeter.serving import request_answers
from ridemeter.serving.store import WINDOW_LAYOUT
from ridemeter.sources.runs import RunStore
from ridemeter.sources.scratch import materialize


def store_history(writes: DataFrame, target_path: str) -> DataFrame:
    """Write all window versions in a write log to a typed table laid out by date and region, and return it."""
    return RunStore(writes.sparkSession, target_path).write(
        request_answers.decode_write_history(ensure_parallelism(writes)), WINDOW_LAYOUT
    )


def serve_requests(
    requests: DataFrame, writes: DataFrame, history_path: str, rejects_path: str
) -> DataFrame:
    """Write the version history of ``writes`` to ``history_path`` and serve timeline and ranking ``requests`` from it.

    Invalid requests are written to ``rejects_path`` with the names of their invalid parameters.
    """
    spark = requests.sparkSession

    def validate_requests() -> DataFrame:
        parsed = materialize(request_answers.parse_requests(requests))
        RunStore(spark, rejects_path).write(
            parsed.filter("refused != ''").select(
                "request_id", "requested_at", "refused"
            )
        )
        return parsed.filter("refused = ''")

    valid_requests, history = run_concurrently(
        spark, validate_requests, lambda: store_history(writes, history_path)
    )
    return request_answers.build_responses(valid_requests, history)
