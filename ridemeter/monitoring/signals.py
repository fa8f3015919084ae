"""Signals: the time series used by alert rules and dashboards."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.functions.logic import any_of
from ridemeter.monitoring.api_health import (
    compute_error_ratio,
    compute_latency_quantiles,
)
from ridemeter.monitoring.series import TARGET, Selector, counter_rates, gauge_values

# These sources process each series independently, so signals with different selectors can share one pass.
_PER_SERIES_SOURCES = (gauge_values, counter_rates)


@dataclass(frozen=True)
class Signal:
    """One output ``column`` of ``source`` applied to the selected series."""

    source: Callable[[DataFrame], DataFrame]
    selector: Selector
    column: str


def gauge(selector: Selector) -> Signal:
    """Build a signal for the latest value of each series."""
    return Signal(gauge_values, selector, "value")


def rate(selector: Selector) -> Signal:
    """Build a signal for the per-second rate of each series over five minutes."""
    return Signal(counter_rates, selector, "rate")


def minute_increase(selector: Selector) -> Signal:
    """Build a signal for the increase of each series over one minute."""
    return Signal(counter_rates, selector, "increase_1m")


def quantile(selector: Selector, name: str) -> Signal:
    """Build a signal for a histogram's ``p50``, ``p95`` or ``p99``, per instance and handler."""
    return Signal(_quantile_series, selector, name)


def error_share(selector: Selector) -> Signal:
    """Build a signal for the fraction of requests that return a server error, per instance."""
    return Signal(_error_series, selector, "error_ratio")


def evaluate(samples: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Return every signal's data points: ``signal_no``, the target columns, ``labels``, ``tick`` and ``value``.

    Signals share computation where possible: one pass for all gauges and one for all rates.
    """
    signal_groups = defaultdict(dict)
    for i, signal in enumerate(signals):
        signal_groups[
            signal.source,
            None if signal.source in _PER_SERIES_SOURCES else signal.selector,
        ][i] = signal
    return reduce(
        DataFrame.unionByName,
        [
            _evaluate_source(samples, source, group)
            for (source, _), group in signal_groups.items()
        ],
    )


def _evaluate_source(
    samples: DataFrame,
    source: Callable[[DataFrame], DataFrame],
    signals_by_index: Mapping[int, Signal],
) -> DataFrame:
    """Run ``source`` once and fan out each output row to the signals whose selectors match it."""
    predicates = {
        signal.selector: signal.selector.matches()
        for signal in signals_by_index.values()
    }
    matched_indices = [
        F.when(predicates[s.selector], i) if source in _PER_SERIES_SOURCES else F.lit(i)
        for i, s in signals_by_index.items()
    ]
    value = F.coalesce(
        *[
            F.when(F.col("signal_no") == i, F.col(signal.column))
            for i, signal in signals_by_index.items()
        ]
    )
    return (
        source(samples.filter(any_of(predicates.values())))
        .withColumn("signal_no", F.explode(F.array(*matched_indices)))
        .filter("signal_no is not null")
        .select("signal_no", *TARGET, "labels", "tick", value.alias("value"))
        .filter("value is not null")
    )


def _quantile_series(buckets: DataFrame) -> DataFrame:
    return compute_latency_quantiles(buckets).withColumns(
        {"job": F.lit(""), "labels": F.expr("map('handler', handler)")}
    )


def _error_series(requests: DataFrame) -> DataFrame:
    return compute_error_ratio(requests).withColumns(
        {"job": F.lit(""), "labels": F.create_map().cast("map<string, string>")}
    )
