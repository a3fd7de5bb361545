"""Tests for the quality classifier on synthetic prose and deliberately corrupted variants."""

import numpy as np
import pytest

from reelpulse.llm.quality import STATISTICS, document_statistics, fit_quality_model
from tests.llm.corpus import make_documents, random_prose, words

JUNK_GENERATORS = (
    lambda tokens: "!! ".join(tokens).upper(),
    " | ".join,
    lambda tokens: " ".join(word for word in tokens[:4] for _ in range(30)),
)


def generate_labelled_rows(seeds):
    for seed in seeds:
        length = 30 + 7 * seed % 200
        junk = JUNK_GENERATORS[seed % 3](words(length, seed))
        yield (seed, random_prose(length, seed), 1) if seed % 4 else (seed, junk, 0)


def fit_model(spark, rows, labels, **options):
    features_df = document_statistics(make_documents(spark, rows))
    return fit_quality_model(
        features_df,
        spark.createDataFrame(labels, "doc_id long, quality int"),
        **options,
    )


def collect_scores(spark, model, rows):
    return (
        document_statistics(make_documents(spark, rows))
        .select("doc_id", model.score())
        .collect()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_labelled_rows(range(200)))
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 1), (999, 0)]
    return fit_model(
        spark, rows, [(doc_id, label) for doc_id, _, label in rows] + edge_case_labels
    )


def test_classifies_held_out_documents_correctly(spark, model):
    rows = list(generate_labelled_rows(range(200, 300)))
    scores = dict(collect_scores(spark, model, rows))
    assert all((scores[doc_id] >= 0.3) == label for doc_id, _, label in rows)


def test_scores_match_reference_quadratic_discriminant(spark):
    rng = np.random.default_rng(0)
    labels = np.arange(300) % 3 > 0
    features = rng.normal(
        0.2 * labels[:, None], 1 + 0.2 * labels[:, None], (300, len(STATISTICS))
    )
    features_df = spark.createDataFrame(
        enumerate(features.tolist()), "doc_id long, statistics array<double>"
    )
    labels_df = spark.createDataFrame(
        enumerate(map(int, labels)), "doc_id long, quality int"
    )
    model = fit_quality_model(features_df, labels_df, pooling=0.2, shrinkage=0.1)

    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    densities = []
    for label in (0, 1):
        covariance = (
            0.8 * class_covs[label] + 0.2 * (class_covs[0] + 2 * class_covs[1]) / 3
        )
        covariance = 0.9 * covariance + 0.1 * np.diag(features.var(axis=0))
        centred = features - features[labels == label].mean(axis=0)
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        prior = (labels == label).sum() + 1
        densities.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.linalg.det(covariance) ** 0.5
        )
    scores = [
        score
        for _, score in sorted(features_df.select("doc_id", model.score()).collect())
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-5)


def test_edge_case_scores_are_valid_probabilities(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "é" * 300_000),
        (5, random_prose(80_000, 1)),
        (None, "a"),
        (None, "a"),
    ]
    scores = collect_scores(spark, model, rows)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]
    assert collect_scores(spark, model, []) == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)]
)
def test_score_equals_prior_for_degenerate_labels(spark, labels, score):
    rows = [(1, "the same"), (2, "the same")]
    assert [
        actual
        for _, actual in collect_scores(spark, fit_model(spark, rows, labels), rows)
    ] == pytest.approx([score] * 2)
