"""Tests for language identification on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridemeter.llm import corpus
from ridemeter.llm.language_id import fit_language_model, identify_language
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_input_columns,
    generate_mixed_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_records, values

ROWS = generate_mixed_corpus(400)


@pytest.fixture(scope="module")
def model(spark):
    return corpus.train_language_model(make_documents_df(spark, ROWS))


def test_classifies_and_accepts_unseen_documents(spark, model):
    predictions = collect_records(
        identify_language(
            make_documents_df(spark, generate_mixed_corpus(300, seed=1)), model
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.9 and not row["rejected"]
        for row in predictions
    )


def test_unknown_languages_are_rejected(model):
    for text in (
        "Это текст на другом языке",
        "これは別の言語の文章です",
        "xkcj vvqk jjxk kqjx",
    ):
        prediction = model.judge(text)
        assert prediction.rejected and prediction.lang_pred in LANGUAGES


def test_scores_are_calibrated_for_indistinguishable_languages(spark):
    rng = random.Random(8)
    ambiguous_rows = [
        {"doc_id": n, "lang": f"twin{n % 2}", "text": generate_prose(rng, "north", 80)}
        for n in range(600)
    ]
    ambiguous_model = fit_language_model(make_documents_df(spark, ambiguous_rows))
    predictions = [
        ambiguous_model.judge(generate_prose(rng, "north", 40)) for _ in range(100)
    ]
    assert np.mean([prediction.score for prediction in predictions]) < 0.6
    assert np.mean([prediction.rejected for prediction in predictions]) > 0.9


def test_foreign_boilerplate_in_training_data_does_not_cause_false_rejections(spark):
    rng = random.Random(19)
    noisy_rows = [
        row | {"text": f"{row['text']}\n{generate_prose(rng, 'north', 40)}"}
        for row in generate_mixed_corpus(1_000)
    ]
    model = fit_language_model(make_documents_df(spark, noisy_rows))
    predictions = collect_records(
        identify_language(
            make_documents_df(spark, generate_mixed_corpus(300, seed=1)), model
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.9 and not row["rejected"]
        for row in predictions
    )


def test_rare_language_is_represented_in_small_sample(spark):
    rng = random.Random(9)
    rows = [
        {"doc_id": 0, "lang": "north", "text": generate_prose(rng, "north", 30)}
    ] * 1_000
    rows += [
        {"doc_id": n, "lang": "north", "text": generate_prose(rng, "north", 30)}
        for n in range(2_000)
    ]
    rows += [
        {"doc_id": -n, "lang": "east", "text": generate_prose(rng, "east", 60)}
        for n in range(10)
    ]
    assert (
        fit_language_model(make_documents_df(spark, rows), sample_size=40)
        .judge(generate_prose(rng, "east", 50))
        .lang_pred
        == "east"
    )


def test_held_out_labels_and_partitioning_do_not_change_the_model(spark, model):
    mislabelled_df = make_documents_df(spark, ROWS).withColumn(
        "lang", F.when(corpus.is_held_out(), "west").otherwise(F.col("lang"))
    )
    retrained_model = corpus.train_language_model(mislabelled_df.repartition(7))
    assert retrained_model.languages == model.languages and np.array_equal(
        retrained_model.embeddings, model.embeddings
    )


def test_edge_case_rows_are_classified_on_full_text(spark, model):
    rng = random.Random(10)
    misleading_prefix_text = (
        generate_prose(rng, "north", 2_000)
        + f" {generate_prose(rng, 'east', 1_000)}" * 200
    )
    texts = [
        *EDGE_CASE_TEXTS,
        misleading_prefix_text,
        {"doc_id": None, "text": generate_prose(rng, "south", 50)},
        {"doc_id": 1, "text": ""},
    ]
    predictions = collect_records(
        identify_language(
            with_conflicting_columns(make_documents_df(spark, texts)), model
        ),
        "doc_id",
    )
    assert len(predictions) == len(texts)
    for row in predictions:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert (
            row["lang_pred"] in LANGUAGES
            if has_letter
            else (row["lang_pred"], row["rejected"]) == ("und", True)
        )
        assert 0 <= row["score"] <= 1 and preserves_input_columns(
            row, "lang_pred", "score", "rejected"
        )
    assert [row["lang_pred"] for row in predictions[-2:]] == ["east", "south"]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 values"):
        fit_language_model(make_documents_df(spark, ROWS), max_languages=2)


def test_trains_on_zero_or_one_language(spark):
    docs_df = make_documents_df(spark, ["some words", "123", None])
    fallback_model = fit_language_model(docs_df)
    assert (
        values(identify_language(docs_df, fallback_model), "lang_pred", "rejected")
        == [("und", False)] + [("und", True)] * 2
    )
    assert identify_language(make_documents_df(spark, []), fallback_model).isEmpty()
    # The last byte is corrupted on purpose.
    single_language_df = docs_df.withColumns(
        {"lang": F.lit("only"), "text": F.concat("text", F.lit(b"\xff").cast("string"))}
    )
    assert fit_language_model(single_language_df).judge("more words") == (
        "only",
        1.0,
        False,
    )
