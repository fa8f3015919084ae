"""Text quality classifier trained with positive-unlabelled (PU) learning, so it needs no negative examples.

Unlabelled text is a mixture of positives (good text, represented by trusted documents) and
negatives (bad text). Given the class prior, the negative risk is the loss on the unlabelled data
minus the prior times the loss on the trusted documents. The model minimises this unbiased risk
estimate, with a non-negativity constraint on the difference to prevent overfitting (Kiryo et al.,
2017). The prior is estimated from all unlabelled rows by best bin estimation (Garg et al., 2021).

Features are document-level text statistics, so one model serves all languages. The model is a
logistic regression on how far each feature lies above or below its typical range in the trusted
documents.
"""

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemeter.llm.sampling import collect_bottom_k_sample, hash_to_uniform
from ridemeter.llm.workers import (
    as_text,
    to_code_points,
    map_bytes,
    distribute_library,
    unicode_categories,
)
from ridemeter.operators.evaluation import with_pushdown_barrier
from ridemeter.sources.scratch import materialize

SAMPLE_SIZE = 20_000
THRESHOLD = 0.7

CHARACTER_CLASSES = (
    "other",
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "punctuation",
    "exclamation",
    "symbol",
)
FEATURES = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "log_words",
    "mean_word_length",
    "short_word_share",
    "repeated_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_triple_share",
)

_MAX_SHORT_WORD_LENGTH = 3
# A feature value is typical within this many interdecile ranges of the trusted documents' median.
_USUAL_RANGES = 1.25
_MIN_SPREAD = 0.025
_STEPS = 300
_LEARNING_RATE = 0.05
_MIN_WEIGHT_DECAY = 1e-3
_SCORE_BINS = 1_000
# At the minimum weight decay, a gradient error of this size shifts a weight by 0.01.
_GRADIENT_TOLERANCE = 1e-5
_MAX_PASSES = 50
# Rows are summed in fixed point, in units of 1 / _FIXED_POINT_SCALE. Sums of _ROW_BATCH_SIZE rows are exact in a double.
_FIXED_POINT_SCALE = 2.0**32
_ROW_BATCH_SIZE = 4_096

# Maps weights to a mean loss and its gradient.
_LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """Model fitted by :func:`fit_quality_model`. ``prior`` is the estimated positive rate in the unlabelled data."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept and each feature's log excess above and below its typical range."""
        deviation = (features - self.centre) / self.spread
        excess = np.log(np.maximum(np.hstack([deviation, -deviation]), 1))
        return np.hstack([np.ones((len(features), 1)), excess])

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        return _sigmoid(self.inputs(features) @ self.weights) * (
            features[:, FEATURES.index("log_words")] > 0
        )


def extract_text_features(text: Column) -> Column:
    """Compute the ``FEATURES`` of the full text as an array. All are 0 for null or empty text."""
    return map_bytes(
        text, lambda texts: list(map(_compute_features, texts)), "array<float>"
    )


def featurize_documents(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``features`` so that fitting and scoring don't re-read the text."""
    return materialize(
        docs.select("doc_id", extract_text_features(F.col("text")).alias("features"))
    )


def fit_quality_model(
    trusted_df: DataFrame, unlabelled_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Fit the model on two DataFrames of ``doc_id`` and ``features``. Both are scanned several times.

    At most ``sample_size`` trusted rows are used. All unlabelled rows contribute to the weights and
    the prior; a sample of them is used only for initialisation. They may include the trusted rows.
    With fewer than two trusted rows, or no unlabelled rows, there is no basis for rejecting any text,
    so the model scores every text that has a word as 1.
    """
    positives = _sample_features(trusted_df, sample_size)
    unlabelled_sample = _sample_features(unlabelled_df, sample_size)
    if len(positives) < 2 or not len(unlabelled_sample):
        accept_all_weights = np.append(np.inf, np.zeros(2 * len(FEATURES)))
        return QualityModel(
            np.zeros(len(FEATURES)), np.ones(len(FEATURES)), accept_all_weights, 1.0
        )
    p10, median, p90 = np.quantile(positives, [0.1, 0.5, 0.9], axis=0)
    base_model = QualityModel(
        median, np.maximum(_USUAL_RANGES * (p90 - p10), _MIN_SPREAD), np.empty(0), 1.0
    )
    prior = _estimate_prior(base_model, positives, unlabelled_sample, unlabelled_df)
    weights = _minimise_risk(
        base_model, positives, unlabelled_sample, unlabelled_df, prior
    )
    return replace(base_model, weights=weights, prior=prior)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and a ``predicted`` label.

    ``predicted`` is 1 if the score is at least ``threshold``. Only ``text`` is read. Text that is
    null or has no words scores 0.
    """

    def score_batch(texts: list[bytes]) -> np.ndarray:
        return model.scores(
            np.array(list(map(_compute_features, texts))).reshape(-1, len(FEATURES))
        )

    return _with_prediction(
        docs, map_bytes(F.col("text"), score_batch, "double"), threshold
    )


def score_featurized(
    features_df: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Like :func:`score_quality`, but for the output of :func:`featurize_documents`."""
    return _with_prediction(features_df, _score_features(features_df, model), threshold)


def _with_prediction(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    return with_pushdown_barrier(df, "score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _score_features(features_df: DataFrame, model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.scores(_to_feature_matrix(features)))

    distribute_library(features_df.sparkSession)
    return score("features")


def _sample_features(df: DataFrame, size: int) -> np.ndarray:
    draws_df = df.select(
        "features", (hash_to_uniform("doc_id", "features") * df.count()).alias("draw")
    )
    return _to_feature_matrix(
        collect_bottom_k_sample(draws_df.filter(F.col("draw") < size), size)["features"]
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES))


def _estimate_prior(
    base_model: QualityModel,
    positives: np.ndarray,
    unlabelled_sample: np.ndarray,
    unlabelled_df: DataFrame,
) -> float:
    """Estimate the class prior with best bin estimation.

    Texts are ranked by a trusted-versus-unlabelled classifier. The prior is the ratio of the unlabelled
    and trusted fractions that score above a high cutoff. Half of the trusted sample trains the ranker,
    and the other half is held out for the estimate.
    """
    positive_inputs = base_model.inputs(positives[::2])

    def gradient_fn(negative_loss_fn: _LossFunction, weights: np.ndarray) -> np.ndarray:
        return (
            _logistic_loss(positive_inputs, weights, 1)[1]
            + negative_loss_fn(weights)[1]
        ) / 2

    ranker = replace(
        base_model,
        weights=_fit(
            gradient_fn, len(positives), base_model, unlabelled_sample, unlabelled_df
        ),
    )
    score_bin = F.floor(_score_features(unlabelled_df, ranker) * (_SCORE_BINS - 1))
    unlabelled_counts = np.zeros(_SCORE_BINS)
    for bin_index, count in (
        unlabelled_df.select(score_bin.alias("bin")).groupBy("bin").count().collect()
    ):
        unlabelled_counts[bin_index] = count
    trusted_counts = np.bincount(
        np.int32(ranker.scores(positives[1::2]) * (_SCORE_BINS - 1)),
        minlength=_SCORE_BINS,
    )

    unlabelled_tail, trusted_tail = (
        np.cumsum(c[::-1]) / c.sum() for c in (unlabelled_counts, trusted_counts)
    )
    uncertainty = unlabelled_counts.sum() ** -0.5 + trusted_counts.sum() ** -0.5
    best_bin = np.argmin(
        (unlabelled_tail + uncertainty) / np.maximum(trusted_tail, 1e-9)
    )
    return float(min(unlabelled_tail[best_bin] / trusted_tail[best_bin], 1.0))


def _minimise_risk(
    base_model: QualityModel,
    positives: np.ndarray,
    unlabelled_sample: np.ndarray,
    unlabelled_df: DataFrame,
    prior: float,
) -> np.ndarray:
    positive_inputs = base_model.inputs(positives)

    def gradient_fn(negative_loss_fn: _LossFunction, weights: np.ndarray) -> np.ndarray:
        _, pos_risk_grad = _logistic_loss(positive_inputs, weights, 1)
        trusted_loss, trusted_grad = _logistic_loss(positive_inputs, weights, -1)
        unlabelled_loss, unlabelled_grad = negative_loss_fn(weights)
        neg_risk_grad = unlabelled_grad - prior * trusted_grad
        return (
            prior * pos_risk_grad + neg_risk_grad
            if unlabelled_loss >= prior * trusted_loss
            else -neg_risk_grad
        )

    return _fit(
        gradient_fn, len(positives), base_model, unlabelled_sample, unlabelled_df
    )


def _fit(
    gradient_fn: Callable[[_LossFunction, np.ndarray], np.ndarray],
    num_positives: int,
    base_model: QualityModel,
    unlabelled_sample: np.ndarray,
    unlabelled_df: DataFrame,
) -> np.ndarray:
    """Fit weights by gradient descent, where ``gradient_fn`` depends on the negative-class loss of all unlabelled rows.

    The weights are initialised on ``unlabelled_sample``. Each pass then aggregates the loss over all rows
    and optimises its second-order approximation within a per-weight trust region, whose radius halves
    when that weight overshoots. The fit converges when the step lies inside the trust region and the
    next pass confirms the approximated gradient.
    """
    sample_loss = partial(
        _logistic_loss, base_model.inputs(unlabelled_sample), label=-1
    )
    weights = _optimise_with_adam(
        partial(gradient_fn, sample_loss),
        num_positives,
        np.zeros(2 * len(FEATURES) + 1),
    )
    full_loss = _approximate_negative_loss(
        unlabelled_df, replace(base_model, weights=weights)
    )
    step = np.zeros_like(weights)
    radius = np.ones_like(weights)
    for _ in range(_MAX_PASSES):
        prev_step = step
        step = (
            _optimise_with_adam(
                partial(gradient_fn, full_loss), num_positives, weights, radius
            )
            - weights
        )
        if (overshot := -step * np.sign(prev_step) > radius / 2).any():
            radius = np.where(overshot, radius / 2, radius)
            step = (
                _optimise_with_adam(
                    partial(gradient_fn, full_loss), num_positives, weights, radius
                )
                - weights
            )
        weights = weights + step
        prev_loss = full_loss
        full_loss = _approximate_negative_loss(
            unlabelled_df, replace(base_model, weights=weights)
        )
        within_radius = not np.isclose(np.abs(step), radius).any()
        if (
            within_radius
            and np.abs(full_loss(weights)[1] - prev_loss(weights)[1]).max()
            <= _GRADIENT_TOLERANCE
        ):
            return weights
    warnings.warn(
        f"the quality model has not settled after {_MAX_PASSES} passes",
        RuntimeWarning,
        stacklevel=2,
    )
    return weights


def _approximate_negative_loss(
    unlabelled_df: DataFrame, model: QualityModel
) -> _LossFunction:
    """Return a second-order approximation of the mean negative-class loss of all rows around the model's weights.

    Tasks sum fixed-point integers, so the result is independent of row order and partitioning.
    """
    num_weights = len(model.weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + num_weights + num_weights**2, object)
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                inputs = model.inputs(
                    _to_feature_matrix(batch["features"].slice(start, _ROW_BATCH_SIZE))
                )
                logits = (inputs * model.weights).sum(axis=1, keepdims=True)
                probs = _sigmoid(logits)
                loss = np.rint(_FIXED_POINT_SCALE * np.logaddexp(0, logits)).sum()
                grad = np.rint(_FIXED_POINT_SCALE * probs * inputs).sum(axis=0)
                hessian_factor = np.rint(
                    np.sqrt(_FIXED_POINT_SCALE * probs * (1 - probs)) * inputs
                )
                terms = np.hstack(
                    [
                        _FIXED_POINT_SCALE * len(inputs),
                        loss,
                        grad,
                        (hessian_factor.T @ hessian_factor).ravel(),
                    ]
                )
                sums += terms.astype(np.int64).astype(object)
        yield pa.record_batch(
            {
                "term": np.arange(len(sums)),
                "units": pa.array(sums.tolist(), pa.decimal128(38)),
            }
        )

    distribute_library(unlabelled_df.sparkSession)
    partial_sums_df = unlabelled_df.select("features").mapInArrow(
        aggregate_partition, "term long, units decimal(38, 0)"
    )
    totals = np.array(
        [
            float(units)
            for _, units in sorted(
                partial_sums_df.groupBy("term").agg(F.sum("units")).collect()
            )
        ]
    )
    (loss,), grad, hessian = np.split(totals[1:] / totals[0], [1, 1 + num_weights])

    def quadratic_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        step = weights - model.weights
        grad_delta = hessian.reshape(num_weights, num_weights) @ step
        return loss + (grad + grad_delta / 2) @ step, grad + grad_delta

    return quadratic_loss


def _logistic_loss(
    inputs: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, treating every row as having ``label`` (1 or -1)."""
    error_probs = _sigmoid(-label * (inputs @ weights))
    return -np.log(np.maximum(1 - error_probs, 1e-12)).mean(), -label * (
        error_probs @ inputs
    ) / len(inputs)


def _optimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    num_positives: int,
    initial_weights: np.ndarray,
    radius: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Run Adam with learning rate decay, clipping the weights to within ``radius`` of ``initial_weights``.

    Weight decay applies to all weights except the intercept, and is stronger with fewer positive examples.
    """
    weight_decay = max(1 / num_positives, _MIN_WEIGHT_DECAY)
    weights, (first_moment, second_moment) = initial_weights, np.zeros(
        (2, len(initial_weights))
    )
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(weights) + weight_decay * np.append(0, weights[1:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS) * direction
        weights = np.clip(weights, initial_weights - radius, initial_weights + radius)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _compute_features(utf8: bytes) -> np.ndarray:
    text = as_text(utf8)
    words = text.split()
    if not words:
        return np.zeros(len(FEATURES), np.float32)
    class_counts = np.bincount(
        _character_class_table().take(to_code_points(text), mode="clip"),
        minlength=len(CHARACTER_CLASSES),
    )
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    # Encode each word as the index of its first occurrence.
    word_ids = np.fromiter(
        map({}.setdefault, words, range(len(words))), np.int64, len(words)
    )
    word_counts = np.bincount(word_ids)
    trigrams = np.sort(
        (word_ids[:-2] * len(words) + word_ids[1:-1]) * len(words) + word_ids[2:]
    )
    word_stats = (
        lengths.sum(),
        np.count_nonzero(lengths <= _MAX_SHORT_WORD_LENGTH),
        len(words) - np.count_nonzero(word_counts),
        word_counts.max() - 1,
        np.count_nonzero(word_ids[1:] == word_ids[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    )
    feature_groups = (
        class_counts / len(text),
        [np.log1p(len(words))],
        np.divide(word_stats, len(words)),
    )
    return np.concatenate(feature_groups, dtype=np.float32)


@cache
def _character_class_table() -> np.ndarray:
    """Build a lookup table from code point to ``CHARACTER_CLASSES`` index. Later rules override earlier ones."""
    categories = unicode_categories()
    major_categories = categories.astype("U1")
    class_selectors = {
        "lower": np.isin(major_categories, ["L", "M"]),
        "upper": categories == "Lu",
        "digit": major_categories == "N",
        "space": np.append(
            np.flatnonzero(major_categories == "Z"), to_code_points("\t\r")
        ),
        "line_break": to_code_points("\n"),
        "punctuation": major_categories == "P",
        "exclamation": to_code_points("!?"),
        "symbol": np.append(
            np.flatnonzero(major_categories == "S"), to_code_points("#%&*@\\_")
        ),
    }
    table = np.zeros(len(categories), np.uint8)
    for name, selector in class_selectors.items():
        table[selector] = CHARACTER_CLASSES.index(name)
    return table
