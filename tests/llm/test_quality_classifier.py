"""Tests for the positive-unlabelled quality classifier on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridemeter.llm import corpus
from ridemeter.llm.quality_classifier import (
    FEATURES,
    featurize_documents,
    fit_quality_model,
    score_featurized,
    score_quality,
    extract_text_features,
)
from ridemeter.llm.sampling import hash_to_uniform
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_input_columns,
    generate_mixed_corpus,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_records, values

LABELS_SCHEMA = "doc_id long, quality int"
ROWS = generate_mixed_corpus(1_200)


@pytest.fixture(scope="module")
def labels(spark):
    """Label a third of the high-quality documents and none of the low-quality ones."""
    return make_df(spark, LABELS_SCHEMA, [row for row in ROWS[::3] if row["quality"]])


@pytest.fixture(scope="module")
def model(spark, labels):
    return corpus.train_quality_model(
        featurize_documents(make_documents_df(spark, ROWS)), labels
    )


def compute_accuracy(spark, model):
    test_rows = generate_mixed_corpus(400, seed=1)
    predictions = collect_records(
        score_quality(make_documents_df(spark, test_rows), model), "doc_id"
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in predictions
    )
    return np.mean(
        [
            prediction["predicted"] == row["quality"]
            for prediction, row in zip(predictions, test_rows, strict=True)
        ]
    )


def test_estimates_class_prior_and_rejects_unlabelled_low_quality_text(spark, model):
    assert model.prior == pytest.approx(0.8, abs=0.04)
    assert compute_accuracy(spark, model) >= 0.98


@pytest.mark.parametrize("original", [0, 1], ids=["junk", "good"])
def test_stays_accurate_when_a_third_of_rows_are_unlabelled_duplicates(
    spark, labels, original
):
    duplicates = [
        ROWS[original] | {"doc_id": 10_000 + n} for n in range(len(ROWS) // 2)
    ]
    assert (
        compute_accuracy(
            spark,
            corpus.train_quality_model(
                featurize_documents(make_documents_df(spark, ROWS + duplicates)), labels
            ),
        )
        >= 0.98
    )


def test_stays_accurate_with_small_sample_size(spark):
    features_df = featurize_documents(make_documents_df(spark, ROWS))
    assert (
        compute_accuracy(
            spark,
            fit_quality_model(
                features_df.filter("doc_id % 5 = 1"), features_df, sample_size=150
            ),
        )
        >= 0.95
    )


@pytest.mark.filterwarnings("error:the quality model has not settled")
def test_matches_full_data_model_when_sample_has_no_low_quality_text(spark):
    features_df = featurize_documents(make_documents_df(spark, ROWS))
    positive_df = features_df.filter("doc_id % 5 = 1")
    is_low_quality = F.col("doc_id") % 5 == 0
    # A sample of 300 only includes rows whose uniform hash is below 1/3.
    unlabelled_df = features_df.filter(
        ~is_low_quality | (hash_to_uniform("doc_id", "features") > 1 / 3)
    )
    sampled_model, full_model = (
        fit_quality_model(positive_df, unlabelled_df, size) for size in (300, len(ROWS))
    )
    assert compute_accuracy(spark, sampled_model) >= 0.98
    assert sampled_model.prior == pytest.approx(full_model.prior, abs=0.01)
    assert sampled_model.weights == pytest.approx(full_model.weights, abs=0.1)
    assert np.array_equal(
        fit_quality_model(positive_df, unlabelled_df.repartition(3), 300).weights,
        sampled_model.weights,
    )


def test_held_out_labels_and_partitioning_do_not_change_the_model(spark, labels, model):
    docs_df = make_documents_df(spark, ROWS).repartition(7)
    held_out_labels_df = docs_df.filter(corpus.is_held_out()).select(
        "doc_id", F.lit(1).alias("quality")
    )
    noisy_labels_df = make_df(
        spark, LABELS_SCHEMA, [(None, 1), (0, None), (5, 1), (5, 0), (10**9, 1)]
    )
    retrained_model = corpus.train_quality_model(
        featurize_documents(docs_df),
        labels.union(labels).union(held_out_labels_df).union(noisy_labels_df),
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_precomputed_features_and_raw_text_get_same_scores(spark, model):
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, *ROWS[10:30]])
    columns = ("doc_id", "score", "predicted")
    assert_rows_equal(
        score_featurized(featurize_documents(docs_df), model).select(*columns),
        score_quality(docs_df, model).select(*columns),
    )


def test_features_match_hand_computed_values(spark):
    [(features,)] = values(
        make_documents_df(spark, ["Go go go go go!\n$12."]).select(
            extract_text_features(F.col("text"))
        )
    )
    char_ratios = np.array([0, 9, 1, 2, 4, 1, 1, 1, 1]) / 20
    assert len(features) == len(FEATURES)
    assert features == pytest.approx(
        [*char_ratios, np.log(7), 15 / 6, 5 / 6, 2 / 6, 2 / 6, 2 / 6, 0]
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    misleading_prefix_text = ROWS[1]["text"] + " buy now!!" * 200_000
    texts = [
        *EDGE_CASE_TEXTS,
        misleading_prefix_text,
        {"doc_id": None, "text": ROWS[1]["text"]},
        {"doc_id": 3, "text": "x"},
    ]
    predictions = collect_records(
        score_quality(with_conflicting_columns(make_documents_df(spark, texts)), model),
        "doc_id",
    )
    assert len(predictions) == len(texts)
    assert all(
        0 <= row["score"] <= 1 and preserves_input_columns(row, "score", "predicted")
        for row in predictions
    )
    assert [row["score"] for row in predictions[:3]] == [0, 0, 0]
    assert [row["predicted"] for row in predictions[-2:]] == [0, 1]


def test_model_without_positive_labels_accepts_any_text_with_words(spark):
    docs_df = make_documents_df(spark, ["some text", None])
    fallback_model = corpus.train_quality_model(
        featurize_documents(docs_df), make_df(spark, LABELS_SCHEMA, [])
    )
    assert values(score_quality(docs_df, fallback_model), "doc_id", "score") == [
        (0, 1.0),
        (1, 0.0),
    ]
    assert score_quality(make_documents_df(spark, []), fallback_model).isEmpty()
