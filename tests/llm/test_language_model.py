"""Tests for the Bloom filter language model against exact n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from reelpulse.llm import arrays
from reelpulse.llm.language_model import fit_ngram_model, score_texts
from reelpulse.llm.log_frequency_filter import (
    LEVEL_COUNTS,
    LogFrequencyFilter,
    build_shard,
    quantize,
)
from tests.llm.corpus import make_documents, sorted_tuples, random_prose


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def assert_base_scores(actual, rows, training_rows):
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    expected = sorted_tuples(
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / smoothed_total) for n in freqs),
        )
        for doc_id, text in rows
        for freqs in [[counts[token] for token in tokenize(text)]]
    )
    actual = sorted_tuples(actual)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )
    assert all(-math.inf < row[4] <= 0 for row in actual)


def generate_markov_chain(seed, length=80):
    """Generate tokens from a Markov chain with three possible successors per state."""
    rng, state = random.Random(seed), seed % 200
    return [
        f"w{(state := (7 * state + rng.randrange(3)) % 200)}" for _ in range(length)
    ]


def test_filter_never_undercounts_and_rarely_overcounts():
    keys = arrays.mix64(np.arange(40_000))
    counts = np.random.default_rng(0).zipf(1.8, 20_000)
    shard = build_shard(keys[:20_000], counts)
    levels = LogFrequencyFilter(shard, np.array([0, len(shard)])).levels(keys)
    errors = levels - np.append(quantize(counts), np.zeros(20_000))
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.002
    )
    assert np.abs(LEVEL_COUNTS[quantize(counts)] / counts - 1).max() <= 0.25


@pytest.mark.parametrize("order", [2, 3])
def test_context_improves_held_out_score_and_penalizes_shuffled_text(spark, order):
    model = fit_ngram_model(
        make_documents(
            spark, [(n, " ".join(generate_markov_chain(n))) for n in range(300)]
        ),
        order,
    )
    rows = [
        (0, " ".join(generate_markov_chain(999))),
        (1, " ".join(sorted(generate_markov_chain(999)))),
    ]
    original, shuffled = sorted(
        score_texts(make_documents(spark, rows), model).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > original.base_score / 2
        and shuffled.score < shuffled.base_score
    )


def test_scores_approximate_exact_count_model(spark):
    rows = [(n, " ".join(generate_markov_chain(n))) for n in range(200)]
    tokenized_docs = [tokenize(text) for _, text in rows]
    unigrams = Counter(token for tokens in tokenized_docs[:150] for token in tokens)
    bigrams = Counter(
        pair for tokens in tokenized_docs[:150] for pair in zip([None, *tokens], tokens)
    )

    def log_probability(previous, token):
        weight = 0.5 * unigrams[previous] / (unigrams[previous] + 20)
        unigram_prob = (unigrams[token] + 1) / (unigrams.total() + len(unigrams) + 1)
        return math.log10(
            weight * bigrams[previous, token] / unigrams[previous]
            + (1 - weight) * unigram_prob
        )

    scores_df = score_texts(
        make_documents(spark, rows), fit_ngram_model(make_documents(spark, rows[:150]))
    )
    expected = [
        sum(map(log_probability, [None, *tokens], tokens)) for tokens in tokenized_docs
    ]
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=0.03
    )


def test_edge_case_scores_match_with_and_without_broadcast(spark, without_broadcasts):
    texts = [
        None,
        "",
        " \n",
        "The THE the É é",
        "a\x0bb\xa0c",
        random_prose(60_000, 0),
        "z" * 100_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "the end"),
        (3, texts[3]),
        *((n, random_prose(40, n)) for n in range(10, 40)),
    ]
    model = fit_ngram_model(make_documents(spark, rows[:-10]))
    broadcast_rows, sharded_rows = (
        sorted_tuples(
            score_texts(
                make_documents(spark, rows), model, broadcast_bytes=limit
            ).collect()
        )
        for limit in (1 << 30, 10_000)
    )
    assert model.filter_bytes > 10_000
    assert_base_scores(broadcast_rows, rows, rows[:-10])
    assert_base_scores(sharded_rows, rows, rows[:-10])
    assert [row[4] for row in sharded_rows] == pytest.approx(
        [row[4] for row in broadcast_rows], rel=1e-12
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_handles_empty_training_set(spark, rows):
    model = fit_ngram_model(make_documents(spark, []))
    assert_base_scores(
        score_texts(make_documents(spark, rows), model).collect(), rows, []
    )
