"""Tests for monitoring queries on irregular samples spanning multiple time buckets."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridemeter.jobs import monitoring as jobs
from ridemeter.monitoring import dashboards
from ridemeter.sources.feeds import load
from tests.support import START, timestamp_at, make_df, sample, values


def test_archiving_deduplicates_overlapping_samples(spark, tmp_path):
    jobs.archive_samples(
        make_df(spark, "metric_samples", [sample("g", 0, 1.0), sample("g", 300, 2.0)]),
        str(tmp_path),
    )
    next_batch_df = make_df(
        spark, "metric_samples", [sample("g", 300, 2.0), sample("g", 310, 4.0)]
    )
    history_df = jobs.archive_samples(next_batch_df, str(tmp_path))
    assert values(history_df, "interval_start", "avg_value") == [
        (START, 1.0),
        (timestamp_at(300), 3.0),
    ]


def test_jobs_sharing_an_instance_have_separate_status_series(spark):
    samples_df = make_df(
        spark,
        "metric_samples",
        [sample("up", 0, 1.0), sample("up", 0, 0.0, job="kafka")],
    )
    status_df = dashboards.compute_panel_points(samples_df).filter(
        (F.col("panel") == "pipeline_status") & (F.col("tick") == START)
    )
    assert values(status_df, "legend", "value") == [
        ("job=kafka,instance=api.invalid:8000", 0.0),
        ("job=trip-api,instance=api.invalid:8000", 1.0),
    ]
