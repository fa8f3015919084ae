"""Language identification with averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed subwords: character n-grams of length
1 to 4 within a word, including word boundaries. The model is trained by stochastic gradient descent
on a bounded sample and calibrated on a held-out part of it. Inference scores the full text.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemeter.llm.columns import with_struct_fields, text_or_empty
from ridemeter.llm.sampling import collect_bottom_k_sample, hash_to_uniform
from ridemeter.llm.workers import as_text, to_code_points, map_bytes, unicode_categories

UNDETERMINED = "und"
SAMPLE_SIZE = 8_000
MAX_LANGUAGES = 256
PASSAGE_CHARS = 400
# Accept a language if it is at least twice as likely as all others combined.
MIN_SCORE = 2 / 3

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_DIMENSIONS = 16
_SUBWORD_BATCH_SIZE = 16_384

_LEARNING_RATE = 0.5
_EPOCHS = 2
_MIN_STEPS = 4_000
_MIN_EXCERPT_LENGTH = 6
_CALIBRATION_SHARE = 5
_CALIBRATION_EXCERPTS = 2_000
_LOGIT_SCALES = np.geomspace(0.01, 4, 30).tolist()
_LENGTH_EXPONENTS = (0.0, 0.25, 0.5, 0.75, 1.0)
_LABEL_NOISE_RATES = (0.001, 0.01, 0.03, 0.1, 0.3)


class LanguagePrediction(NamedTuple):
    lang_pred: str
    score: float
    rejected: bool


class _Example(NamedTuple):
    language: int
    text: str


@dataclass(frozen=True)
class LanguageModel:
    """Model fitted by :func:`fit_language_model`. At most 68 MB: 2^20 buckets of 16 floats, plus their index."""

    languages: tuple[str, ...]
    # Maps each hash bucket to a row of ``embeddings``. Row 0 is the zero vector for subwords unseen in training.
    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    # Logits are scaled by ``sharpness * n_subwords ** growth``, since longer texts provide stronger evidence.
    sharpness: float = 1.0
    growth: float = 0.0
    least_score: float = 0.0
    least_familiar_share: float = 0.0

    def judge(self, text: str) -> LanguagePrediction:
        if not any(map(str.isalpha, text)):
            return LanguagePrediction(UNDETERMINED, 0.0, True)
        if not self.languages:
            return LanguagePrediction(UNDETERMINED, 0.0, False)
        logits, n_subwords, coverage = self.evidence(text)
        score = float(_softmax(logits * self.sharpness * n_subwords**self.growth).max())
        rejected = score < self.least_score or coverage < self.least_familiar_share
        return LanguagePrediction(self.languages[logits.argmax()], score, rejected)

    def evidence(self, text: str) -> tuple[np.ndarray, int, float]:
        """Return the logits, subword count and fraction of subwords seen in training. ``text`` must contain a letter."""
        rows = self.rows.take(_hash_subwords(text))
        embedding_sum = np.zeros(_DIMENSIONS)
        for start in range(0, len(rows), _SUBWORD_BATCH_SIZE):
            batch = self.embeddings.take(
                rows[start : start + _SUBWORD_BATCH_SIZE], axis=0
            )
            embedding_sum += np.ones(len(batch), np.float32) @ batch
        return (
            embedding_sum / len(rows) @ self.weights,
            len(rows),
            int(np.count_nonzero(rows)) / len(rows),
        )


def fit_language_model(
    docs: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    passage_chars: int = PASSAGE_CHARS,
    max_languages: int = MAX_LANGUAGES,
    min_score: float = MIN_SCORE,
) -> LanguageModel:
    """Fit a language identification model on the ``text`` and ``lang`` columns of ``docs``.

    Samples up to ``sample_size`` documents, balanced across languages, and takes one passage of
    ``passage_chars`` characters from each at a pseudorandom offset. Rows with a null ``lang`` or no
    letters are ignored, and passages are deduplicated. The model rejects texts whose calibrated
    probability is below ``min_score``. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    passages = _sample_passages(docs, sample_size, passage_chars, max_languages)
    languages = tuple(sorted(passages))
    train_set, calibration_set = [], []
    for label, language in enumerate(languages):
        n_held_out = len(passages[language]) // _CALIBRATION_SHARE
        calibration_set += [
            _Example(label, text) for text in passages[language][:n_held_out]
        ]
        train_set += [_Example(label, text) for text in passages[language][n_held_out:]]
    rng = np.random.default_rng(0)
    model = _train(languages, train_set, rng)
    return (
        replace(_calibrate(model, calibration_set, rng), least_score=min_score)
        if calibration_set
        else model
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability as ``score``, and ``rejected``. Only ``text`` is read.

    A text is rejected if its score or subword coverage is too low, e.g. for an unseen script. It still
    gets the most likely language, with ties broken alphabetically. Null texts and texts without
    letters are rejected as ``und`` with score 0. A model fitted on no data also predicts ``und`` for
    all other texts, but does not reject them.
    """

    def predict_batch(texts: list[bytes]) -> list[LanguagePrediction]:
        return [model.judge(as_text(text)) for text in texts]

    return with_struct_fields(
        docs,
        map_bytes(
            F.col("text"),
            predict_batch,
            "struct<lang_pred string, score double, rejected boolean>",
        ),
    )


def _sample_passages(
    docs: DataFrame, sample_size: int, passage_chars: int, max_languages: int
) -> dict[str, list[str]]:
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", F.col("lang").cast("string"), "text"
    )
    language_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"lang has more than {max_languages} values; clean it up or raise max_languages"
        )
    if not language_counts:
        return {}
    stratum_size = F.create_map(
        *(F.lit(value) for row in language_counts for value in row)
    )[F.col("lang")]
    text = F.make_valid_utf8(text_or_empty())
    start = (
        F.pmod(
            F.xxhash64(text), F.greatest(F.length(text) - passage_chars + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    keyed = labelled.withColumn(
        "draw", hash_to_uniform("doc_id", "text") * stratum_size
    )
    candidates = keyed.filter(F.col("draw") < sample_size / len(language_counts)).drop(
        "doc_id"
    )
    sample = collect_bottom_k_sample(
        candidates.withColumn("text", F.substring(text, start, passage_chars)),
        sample_size,
    )
    passages = {}
    for language, passage in dict.fromkeys(
        zip(sample["lang"].to_pylist(), sample["text"].to_pylist(), strict=True)
    ):
        if any(map(str.isalpha, passage)):
            passages.setdefault(language, []).append(passage)
    return passages


def _train(
    languages: tuple[str, ...], examples: Sequence[_Example], rng: np.random.Generator
) -> LanguageModel:
    seen = np.zeros(1 << _BUCKET_BITS, bool)
    for example in examples:
        seen[_hash_subwords(example.text)] = True
    bucket_to_row = np.cumsum(seen, dtype=np.int32) * seen
    embeddings = np.zeros((seen.sum() + 1, _DIMENSIONS), np.float32)
    weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages))).astype(
        np.float32
    )

    n_steps = max(_EPOCHS * len(examples), _MIN_STEPS) if examples else 0
    for step in range(n_steps):
        label, text = examples[rng.integers(len(examples))]
        active_rows, counts = np.unique(
            bucket_to_row[_hash_subwords(_sample_excerpt(text, rng))],
            return_counts=True,
        )
        frequencies = np.float32(counts / counts.sum())
        hidden = frequencies @ embeddings[active_rows]
        logit_grad = _softmax(hidden @ weights)
        logit_grad[label] -= 1
        learning_rate = _LEARNING_RATE * (1 - step / n_steps)
        # Normalize the update so the mean embedding's step size is independent of text length.
        embeddings[active_rows] -= np.outer(
            frequencies * (learning_rate / (frequencies @ frequencies)),
            weights @ logit_grad,
        )
        embeddings[0] = 0
        weights -= np.outer(hidden * (learning_rate / 50), logit_grad)
    return LanguageModel(languages, bucket_to_row, embeddings, weights)


def _calibrate(
    model: LanguageModel, examples: Sequence[_Example], rng: np.random.Generator
) -> LanguageModel:
    """Fit the maximum-likelihood temperature and the minimum subword coverage on held-out excerpts of varying length.

    Some excerpts, such as quotes and boilerplate, aren't in their document's language. This label noise
    rate is fitted too; otherwise the model would be underconfident even on unambiguous text.
    """
    sample = [
        examples[index]
        for index in rng.integers(len(examples), size=_CALIBRATION_EXCERPTS)
    ]
    labels = np.array([example.language for example in sample])
    outputs = [model.evidence(_sample_excerpt(example.text, rng)) for example in sample]
    logits, n_subwords, coverages = map(np.array, zip(*outputs, strict=True))

    def negative_log_likelihood(params: tuple[float, float]) -> float:
        logit_scale, length_exponent = params
        label_probs = _softmax(
            logits * logit_scale * n_subwords[:, None] ** length_exponent
        )[np.arange(len(labels)), labels]
        return min(
            -np.log((1 - rate) * label_probs + rate / len(model.languages)).sum()
            for rate in _LABEL_NOISE_RATES
        )

    logit_scale, length_exponent = min(
        product(_LOGIT_SCALES, _LENGTH_EXPONENTS), key=negative_log_likelihood
    )
    min_coverage = float(np.quantile(coverages, 0.01)) / 2
    return replace(
        model,
        sharpness=logit_scale,
        growth=length_exponent,
        least_familiar_share=min_coverage,
    )


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    """Sample an excerpt of log-uniform length that contains at least one letter."""
    length = int(
        _MIN_EXCERPT_LENGTH * (len(text) / _MIN_EXCERPT_LENGTH) ** rng.random()
    )
    start = int(rng.random() * max(len(text) - length, 0))
    excerpt = text[start : start + length]
    whole_words = excerpt.partition(" ")[2].rpartition(" ")[0]
    return next(
        candidate
        for candidate in (whole_words, excerpt, text)
        if any(map(str.isalpha, candidate))
    )


def _hash_subwords(text: str) -> np.ndarray:
    characters = _word_character_table().take(to_code_points(f" {text} "), mode="clip")
    in_word = characters != 0
    hashes = characters * _HASH_MULTIPLIER
    ngram_hashes = [hashes[in_word]]
    interior_in_word = np.ones(len(characters), bool)
    for length in range(2, _MAX_SUBWORD_LENGTH + 1):
        hashes = (
            hashes[:-1] + characters[length - 1 :] + np.uint32(length)
        ) * _HASH_MULTIPLIER
        if length == 2:
            ngram_hashes.append(hashes[in_word[:-1] | in_word[1:]])
        else:
            interior_in_word = (
                interior_in_word[: len(hashes)] & in_word[length - 2 : -1]
            )
            ngram_hashes.append(hashes[interior_in_word])
    return np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)


@cache
def _word_character_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to 0."""
    table = np.zeros(len(unicode_categories()), np.uint32)
    code_points = np.flatnonzero(np.isin(unicode_categories().astype("U1"), ["L", "M"]))
    table[code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points.tolist()
    ]
    return table


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
