"""Tests for the corpus queries and pipeline, using the sample dataset and injected rows."""

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelpulse.llm import queries
from reelpulse.llm.tables import COLUMNS, read_corpus_table
from reelpulse.scratch import materialize
from reelpulse.sources.tables import table_path
from tests.comparison import data_folder
from tests.llm.corpus import make_documents
from tests.llm.test_personal_data import find_seed_spans
from tests.llm.test_substring_dedup import brute_force


@pytest.fixture(scope="module")
def data_dir():
    return data_folder("sf0.01")


def table(data_dir, name):
    return pd.read_parquet(table_path(data_dir, name))


def test_repeated_passages_match_brute_force(spark, data_dir):
    docs = table(data_dir, "documents")
    expected = brute_force(list(zip(docs.doc_id, docs.text)), 50)
    actual = {
        row.doc_id: row[1:4]
        for row in queries.repeated_passages(spark, data_dir).collect()
    }
    assert actual == {
        doc_id: (size, size - len(retained), n_spans)
        for doc_id, size, n_spans, retained in expected
    }


def test_personal_data_spans_include_all_seed_spans(spark, data_dir):
    texts = table(data_dir, "documents").set_index("doc_id").text
    for row in queries.personal_data_spans(spark, data_dir).collect():
        expected = [
            ":".join(map(str, span)) for span in find_seed_spans(texts[row.doc_id])
        ]
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)


def test_held_out_accuracy(spark, data_dir):
    def collect_held_out(query, table_name):
        return (
            query(spark, data_dir)
            .where("held_out")
            .toArrow()
            .to_pandas()
            .merge(table(data_dir, table_name))
        )

    quality = collect_held_out(queries.quality_scores, "labels")
    language = collect_held_out(queries.language_guesses, "documents")
    assert (quality.predicted == quality.quality).mean() > 0.95
    assert (language.lang_pred == language.lang).mean() > 0.98
    scores = collect_held_out(queries.language_model_scores, "documents")
    assert scores.score.sum() > scores.base_score.sum()


def test_each_stage_affects_only_targeted_documents(spark, data_dir):
    labelled = table(data_dir, "documents").merge(table(data_dir, "labels"))
    high_quality = labelled[
        (labelled.quality == 1)
        & (labelled.lang == "en")
        & labelled.n_chars.between(1500, 4000)
    ]
    unseen_texts = [
        " ".join(text.split()[::-1])
        for text in high_quality.text.unique()
        if not any(map(str.isdigit, text))
    ]
    # The email address and the corrupted text are synthetic.
    injected_rows = [
        (-1, unseen_texts[0] + " indeed"),
        (-2, unseen_texts[0]),
        (-3, unseen_texts[0]),
        (-3, unseen_texts[0]),
        (-4, "!! ".join(unseen_texts[1].upper().split())),
        (-5, f"{unseen_texts[2]}\n{table(data_dir, 'benchmark').text[2]}"),
        (-6, f"{unseen_texts[3]} someone@mail.example"),
        (None, unseen_texts[4]),
    ]
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = make_documents(spark, injected_rows).unionByName(
        docs, allowMissingColumns=True
    )
    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert tuple(docs.columns) == COLUMNS["documents"]
        remaining_injected = docs.where("doc_id < 0 OR doc_id IS NULL").collect()
        remaining_ids.append(sorted(row.doc_id or 0 for row in remaining_injected))
    assert remaining_ids == [
        [-6, -5, -3, -3, -2, -1, 0],
        [-6, -5, -3, 0],
        [-6, -3, 0],
        [-6, -3, 0],
    ]
    assert {row.doc_id: row.text for row in remaining_injected} == {
        -3: unseen_texts[0],
        -6: f"{unseen_texts[3]} [EMAIL]",
        None: unseen_texts[4],
    }
    mixed_df = corpus_pipeline.mix_sources(spark, docs, data_dir)
    words_before, words_after = (
        df.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
        for df in (docs, mixed_df)
    )
    assert words_after == pytest.approx(words_before, rel=0.05)
    assert mixed_df.agg(F.max("epoch")).first()[0] == 3


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, stage):
    rows = [
        (1, None),
        (2, ""),
        (None, None),
        (3, "word " * 50_000),
        (4, "twice"),
        (4, "twice"),
    ]
    docs = make_documents(spark, rows, "lang source").withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result_df = stage(spark, docs, data_dir)
    assert tuple(result_df.columns[:5]) == COLUMNS["documents"]
    expected_count = 5 if stage is corpus_pipeline.drop_near_duplicates else 6
    actual = [row[:2] for row in result_df.collect()]
    assert set(actual) == set(rows) and len(actual) == expected_count
    assert stage(spark, docs.limit(0), data_dir).collect() == []
