"""Document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

High-quality text clusters tightly in a small feature space of text statistics, while low-quality
text deviates in many directions. One Gaussian per class, each with its own covariance, captures
this; a linear classifier would need a separate direction for each type of low-quality text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm import arrays
from reelpulse.llm.texts import TextBatch, annotate, to_list_array

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "prose_marks": _PROSE_PUNCTUATION,
    "symbols": "".join(sorted(set(string.punctuation) - set(_PROSE_PUNCTUATION))),
    "line_ends": "\n",
}
STATISTICS = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "short_words",
    "words_ending_in_symbols",
    "doubled_words",
    "repeated_words",
    "commonest_word",
)
# Smoothing terms for the denominators, so one character or word cannot dominate a very short text.
_PRIOR_BYTES, _PRIOR_WORDS = 24, 4
_MIN_VARIANCE = 1e-6


def document_statistics(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the `statistics` feature array over each row's full text, in `STATISTICS` order.

    Sizes are log-transformed and ratios are square-root-transformed to stabilise their variance.
    Null text is treated as empty, and empty text yields zeros. Duplicate rows and rows with a null
    id are preserved.
    """
    return annotate(docs, _compute_statistics, "statistics array<double>", keep)


def _compute_statistics(batch: pa.RecordBatch) -> list[pa.Array]:
    texts = TextBatch.of(batch["text"])
    words = texts.words()
    n_words = np.diff(words.offsets)
    word_lengths = words.ends - words.starts
    doc_idx = arrays.parent_indices(words.offsets)
    byte_masks = {
        name: np.frombuffer(
            texts.data.translate(bytes(chr(b) in chars for b in range(256))), bool
        )
        for name, chars in _BYTE_CLASSES.items()
    }
    is_first_occurrence = arrays.is_run_start(
        np.sort(doc_idx.astype(np.uint64) << 40 | words.hashes >> 24)
    )
    max_repeats = np.zeros(len(batch), np.int64)
    np.maximum.at(
        max_repeats,
        doc_idx[is_first_occurrence],
        np.diff(arrays.run_offsets(is_first_occurrence)) - 1,
    )
    word_masks = (
        word_lengths <= 3,
        byte_masks["symbols"][words.ends - 1],
        ~arrays.is_run_start(words.hashes, doc_idx),
        ~is_first_occurrence,
    )
    byte_counts = [
        arrays.list_sums(mask, texts.offsets) for mask in byte_masks.values()
    ]
    word_counts = [
        *(arrays.list_sums(mask, words.offsets) for mask in word_masks),
        max_repeats,
    ]
    features = np.vstack(
        [
            np.log1p(n_words),
            np.log1p(
                arrays.list_sums(word_lengths, words.offsets) / np.maximum(n_words, 1)
            ),
            np.sqrt(byte_counts / (np.diff(texts.offsets) + _PRIOR_BYTES)),
            np.sqrt(word_counts / (n_words + _PRIOR_WORDS)),
        ]
    )
    return [
        to_list_array(features.T.ravel(), np.arange(len(batch) + 1) * len(STATISTICS))
    ]


@dataclass(frozen=True)
class Gaussian:
    """Per-class Gaussian. `whitener` is the inverse of its covariance's lower Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self) -> Column:
        """Return the log density of `statistics`, up to a constant shared by all classes."""
        centred = [
            f"(statistics[{i}] - {mean:.17e})" for i, mean in enumerate(self.mean)
        ]
        whitened = (
            " + ".join(
                f"{weight:.17e} * {value}"
                for weight, value in zip(row[: i + 1], centred)
            )
            for i, row in enumerate(self.whitener)
        )
        mahalanobis = F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))
        return float(np.log(np.diag(self.whitener)).sum()) - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of a good document, and the (bad, good) Gaussians if both classes occurred."""

    log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that a `document_statistics` row is good quality."""
        log_odds = F.lit(self.log_odds)
        if self.classes:
            bad, good = self.classes
            log_odds += good.log_density() - bad.log_density()
        return 1 / (1 + F.exp(-log_odds))


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the model on all `document_statistics` rows with a match in `labels` (doc_id, quality).

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the
    diagonal of the overall variances by `shrinkage`. Tasks emit only partial sums of products.

    Labels other than 0 and 1, or with a null id, are ignored; conflicting labels resolve to the
    minimum. If either class is missing, every score is the smoothed fraction of positive labels.
    """
    valid_labels = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min("quality").cast("long").alias("quality"))
    labelled = statistics.select("doc_id", "statistics").join(valid_labels, "doc_id")
    moment_sums = (
        labelled.mapInArrow(_compute_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_idx, total in moment_sums.collect():
        moments.flat[flat_idx] = total

    class_counts = moments[:, 0, 0]
    log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        return QualityModel(log_odds, None)
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    diagonal_cov = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))
    classes = []
    for mean, class_cov in zip(means, covariances):
        shrunk_cov = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        ) + shrinkage * diagonal_cov
        cholesky_factor = np.linalg.cholesky(
            shrunk_cov + _MIN_VARIANCE * np.eye(len(mean))
        )
        classes.append(Gaussian(mean, np.linalg.inv(cholesky_factor)))
    return QualityModel(log_odds, tuple(classes))


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accumulate each class's Gram matrix of the features, with a leading column of ones."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        features = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        features = np.insert(features, 0, 1, axis=1)
        for label in (0, 1):
            class_features = features[batch["quality"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
