"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on text features."""

import math
import operator
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from tallymart.llm.batches import add_package_to_worker_path, to_utf8_bytes

FEATURE_NAMES = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "exclamations",
    "symbols",
    "short_words",
    "top_word",
    "stutters",
    "repeated_words",
    "repeated_pairs",
)

# Weights for shrinking each class covariance towards the pooled covariance, then towards a scaled identity matrix.
POOLING = 0.8
SHRINKAGE = 0.05

# Added to the denominator of every ratio so that very short texts do not produce extreme feature values.
_SMOOTHING = 10

_CHARACTER_CLASSES = (
    _SMALL,
    _CAPITAL,
    _DIGIT,
    _SPACE,
    _SENTENCE_MARK,
    _EXCLAMATION,
    _SYMBOL,
) = range(7)


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional density. ``whitening`` is the precomputed inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to an additive constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = (
            self.prior_log_odds
            + self.good.log_density(features)
            - self.bad.log_density(features)
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``score``, the probability from 0 to 1 that a text is high quality.

        The score depends only on the full text, so identical texts score equally. Null text is scored as empty.
        """

        @arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
                )
            )

        return docs.withColumn(
            "score", predict_probability(_build_features_column(docs))
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit on all documents whose ``quality`` in ``labels`` is 0 or 1. Only two aggregate rows are collected.

    Labels with a null id or any other value are ignored, and duplicate labels count once. If either class
    has no examples, the model falls back to the class priors and gives every text the same score.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("Pooling and shrinkage lie between 0 and 1")
    valid_labels = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    counts, sums, products = _compute_class_moments(
        docs.select("doc_id", _build_features_column(docs).alias("x")).join(
            valid_labels, "doc_id"
        )
    )
    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        standard_normal = Gaussian.of(
            np.zeros(len(FEATURE_NAMES)), np.eye(len(FEATURE_NAMES))
        )
        return QualityModel(standard_normal, standard_normal, prior_log_odds)

    means = sums / counts[:, None]
    covariances = [
        product / count - np.outer(mean, mean)
        for product, count, mean in zip(products, counts, means)
    ]
    pooled = np.average(covariances, axis=0, weights=counts)
    # Scale the identity shrinkage target by each feature's overall variance.
    variances = (
        np.diag(products.sum(axis=0)) / counts.sum()
        - np.square(sums.sum(axis=0) / counts.sum())
        + 1e-4
    )

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        scale = np.mean(np.diag(blended) / variances)
        return (1 - shrinkage) * blended + max(shrinkage * scale, 1e-6) * np.diag(
            variances
        )

    bad, good = (
        Gaussian.of(mean, regularise(covariance))
        for mean, covariance in zip(means, covariances)
    )
    return QualityModel(bad, good, prior_log_odds)


def extract_text_features(text: str) -> list[float]:
    """Return features in ``FEATURE_NAMES`` order, using log sizes and square-root ratios to approximate normality."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_counts = np.bincount(
        _build_char_class_table().take(code_points, mode="clip"),
        minlength=len(_CHARACTER_CLASSES),
    ).tolist()
    non_space_count = len(text) - class_counts[_SPACE]
    words = text.lower().split()
    word_counts = Counter(words)
    char_stats = [
        class_counts[char_class]
        for char_class in (_CAPITAL, _DIGIT, _SENTENCE_MARK, _EXCLAMATION, _SYMBOL)
    ]
    word_stats = [
        sum(count for word, count in word_counts.items() if len(word) <= 3),
        max(word_counts.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
        len(words) - len(word_counts),
        len(words[1:]) - len(set(zip(words, words[1:]))),
    ]
    return [
        math.log1p(len(words)),
        math.log((non_space_count + 5 * _SMOOTHING) / (len(words) + _SMOOTHING)),
        *(math.sqrt(count / (non_space_count + _SMOOTHING)) for count in char_stats),
        *(math.sqrt(count / (len(words) + _SMOOTHING)) for count in word_stats),
    ]


def _build_features_column(docs: DataFrame) -> Column:
    add_package_to_worker_path(docs.sparkSession)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_features(text.as_py().decode()) for text in texts],
            pa.list_(pa.float64()),
        )

    return extract_features(to_utf8_bytes("text"))


def _compute_class_moments(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each class's example count, sum of feature vectors and sum of their outer products."""
    n_features = len(FEATURE_NAMES)
    rows, columns = np.triu_indices(n_features + 1)
    augmented = examples.selectExpr(
        "int(quality)",
        *(f"x[{i}] AS x{i}" for i in range(n_features)),
        f"1D AS x{n_features}",
    )
    sums = augmented.groupBy("quality").agg(
        *(expr(f"sum(x{row} * x{column})") for row, column in zip(rows, columns))
    )
    moments = np.zeros((2, n_features + 1, n_features + 1))
    for quality, *values in sums.collect():
        moments[quality, rows, columns] = moments[quality, columns, rows] = values
    return (
        moments[:, n_features, n_features],
        moments[:, n_features, :n_features],
        moments[:, :n_features, :n_features],
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to its class. Higher code points use the last entry, a symbol."""

    def classify_char(character: str) -> int:
        if character.isspace():
            return _SPACE
        if character in ".,;:'\"’“”()-。、，":
            return _SENTENCE_MARK
        if character in "!?！？":
            return _EXCLAMATION
        if character.isupper():
            return _CAPITAL
        return {"L": _SMALL, "M": _SMALL, "N": _DIGIT}.get(
            unicodedata.category(character)[0], _SYMBOL
        )

    return np.array(
        [classify_char(chr(code_point)) for code_point in range(2**16)], np.uint8
    )
