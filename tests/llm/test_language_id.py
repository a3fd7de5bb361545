"""Tests for language identification on synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from reelpulse.llm.language_id import extract_char_ngrams, fit_language_identifier
from tests.llm.corpus import make_documents, random_prose

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo pe da",
    "bb": "ak ol mi en su at ir vo ep då",
    "cc": "ка ло ми не су та ри во пе да",
}


def sample(seeds, length=40):
    return [
        (3 * seed + lang_index, random_prose(length, seed, syllables=syllables), lang)
        for seed in seeds
        for lang_index, (lang, syllables) in enumerate(SYLLABLES.items())
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(None, None, "dd"), (-1, "some words", None), (-2, "", "aa")]
    return fit_language_identifier(
        make_documents(spark, sample(range(1200)) + invalid_rows, "lang"), 0.05
    )


def sum_next_char_probabilities(model, context):
    ngram = extract_char_ngrams(pa.array([f"{context}x"]))[0][-2]
    ngrams = ngram & np.uint64(2**48 - 1) | np.arange(2**16, dtype=np.uint64) << 48
    return np.exp2(-model.bits(ngrams)).sum()


def test_identifies_held_out_texts_with_low_rejection_rate(spark, identifier):
    predictions = identifier.identify(
        make_documents(spark, sample(range(2000, 2300)), "lang"), ["lang"]
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.99 for row in predictions)
    assert 0 < np.mean([row.rejected for row in predictions]) < 0.08


@pytest.mark.parametrize("context", ["", "kal", "mi s", "qqq"])
def test_next_char_probabilities_sum_to_one(identifier, context):
    assert sum_next_char_probabilities(identifier.models[0], context) == pytest.approx(
        1
    )


def test_pruned_model_probabilities_sum_to_one(spark):
    pruned = fit_language_identifier(
        make_documents(spark, sample(range(20)), "lang"), max_ngrams=600
    )
    assert 0 < sum(len(model.gram_keys) for model in pruned.models) <= 600
    assert sum_next_char_probabilities(pruned.models[0], "kal") == pytest.approx(1)


def test_handles_edge_case_rows_and_unknown_language(spark, identifier):
    unknown_text = random_prose(40, 1, syllables="thr ough wy qu ix")
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 😀"),
        (3, unknown_text),
        (4, random_prose(80_000, 1)),
        (5, "𠀀"),
    ]
    predictions = identifier.identify(
        make_documents(spark, [*rows, (None, "КАЛО"), (None, "КАЛО")])
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == 8 and all(0 <= row.score <= 1 for row in predictions)
    assert {by_id[n][1:4] for n in (0, 1, 2)} == {("und", 0.0, None)}
    assert by_id[3].rejected and {by_id[3].lang_pred, by_id[5].lang_pred} <= set(
        SYLLABLES
    )
    assert (by_id[4].lang_pred, by_id[None].lang_pred) == ("aa", "cc")


def test_breaks_ties_alphabetically(spark):
    docs = make_documents(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], "lang"
    )
    predictions = fit_language_identifier(docs).identify(docs).collect()
    assert {(row.lang_pred, row.score) for row in predictions} == {("yy", 0.5)}


def test_handles_empty_input(spark, identifier):
    empty_df = make_documents(spark, [], "lang")
    assert identifier.identify(empty_df).collect() == []
    prediction = (
        fit_language_identifier(empty_df)
        .identify(make_documents(spark, [(1, "word")]))
        .first()
    )
    assert (prediction.lang_pred, prediction.rejected) == ("und", True)
