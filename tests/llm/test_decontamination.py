"""Tests for FM-index decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from reelpulse.llm.decontamination import decontaminate
from tests.llm.corpus import make_documents, sorted_tuples, random_prose


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + window], set()).add(item_id)
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[tokens[start : start + length]]
        yield doc_id, len(tokens), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


def search(spark, rows, items, **options):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return decontaminate(make_documents(spark, rows), benchmark, **options)


def assert_matches_brute_force(spark, rows, items, window=10, **options):
    actual = search(spark, rows, items, window=window, **options)
    actual = actual.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted_tuples(actual) == sorted_tuples(brute_force(rows, items, window))


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 500, "block_bytes": 100}])
def test_dense_overlaps_match_brute_force_across_shard_and_block_sizes(spark, options):
    rng = random.Random(0)

    def random_text(min_words, max_words):
        return " ".join(
            rng.choices(["a", "B", "b,", "ç", "4"], k=rng.randint(min_words, max_words))
        )

    rows = [(n, random_text(0, 90)) for n in range(60)]
    items = [(n, random_text(3, 9)) for n in range(14)]
    assert_matches_brute_force(spark, rows, items, window=5, **options)


def test_merges_and_removes_contaminated_spans(spark):
    rows = [
        (1, "Größe: ONE two, three four; five six. End"),
        (2, "one two three"),
        (3, None),
        (4, "one two"),
    ]
    items = [(7, "one two three four"), (8, "five six")]
    result_df = search(spark, rows, items, window=3, keep=["doc_id", "spans", "score"])
    assert result_df.columns == [
        "doc_id",
        "score",
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
        "clean_text",
    ]
    assert sorted_tuples(
        result_df.select("doc_id", "spans", "clean_text").collect()
    ) == [
        (1, [(9, 38)], "Größe: . End"),
        (2, [(0, 13)], ""),
        (3, [], None),
        (4, [], "one two"),
    ]


def test_handles_edge_case_rows(spark):
    item = random_prose(18, 0)
    halves = item.split()[:9], item.split()[9:]
    texts = [
        None,
        "",
        "...",
        *map(" ".join, halves),
        f"{random_prose(50_000, 1)} {item.upper()}",
        "x " * 30_000,
    ]
    rows = [*enumerate(texts), (None, item), (9, item), (9, item), (10, "y" * 200_000)]
    items = [
        (1, item),
        (1, item),
        (10, item),
        (2, None),
        (3, "?!"),
        (None, "x x"),
        (9, "unseen " * 12),
    ]
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])]
)
def test_handles_empty_input(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)
