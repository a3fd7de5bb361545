"""Tests for substring deduplication against a brute-force index of all byte windows."""

import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelpulse.llm.burrows_wheeler import build_suffix_array
from reelpulse.llm.substring_dedup import bounded_lcp, deduplicate_substrings
from tests.llm.corpus import make_documents, sorted_tuples, random_prose


def brute_force(rows, length):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - length + 1):
            min_rank_by_window.setdefault(data[start : start + length], rank)
    results = []
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                duplicate_mask[start : start + length] = b"\x01" * length
        retained = bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(masked for masked, _ in groupby(duplicate_mask)),
                retained,
            )
        )
    return sorted_tuples(results)


def collect_dedup_results(spark, rows, length, **options):
    results = deduplicate_substrings(
        make_documents(spark, rows), length, **options
    ).collect()
    return sorted_tuples(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in results
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=60), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_suffix_array_and_lcp_match_brute_force(texts, limit):
    symbols = [symbol for text in texts * 2 for symbol in (*text, 0)]
    suffix_array = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    suffixes = [
        symbols[start : symbols.index(0, start)][:limit] for start in suffix_array
    ]
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert bounded_lcp(np.array(symbols)[suffix_array - 1], limit).tolist() == expected


def test_deduplicates_copies_and_frequent_footer_across_shards(
    spark, without_broadcasts
):
    rng = random.Random(0)
    footer = random_prose(20, 0)
    base = random_prose(900, 1)
    texts = [
        f"{random_prose(15, seed)} {footer} {random_prose(seed % 7, -seed)}"
        for seed in range(2, 120)
    ]
    texts += [base] * 30
    for _ in range(40):
        start, edit_pos = sorted(rng.sample(range(len(base)), 2))
        texts.append(
            f"{base[start:edit_pos]}ß{base[edit_pos : edit_pos + rng.randint(40, 60)]}"
        )
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_dedup_results(spark, rows, 50, shard_bytes=3000) == brute_force(
        rows, 50
    )


def test_handles_short_windows_over_small_alphabet(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("abé", k=rng.randrange(60)))) for n in range(40)]
    assert collect_dedup_results(spark, rows, 9) == brute_force(rows, 9)


def test_handles_edge_case_rows(spark):
    long_text = random_prose(40_000, 2)
    passage = random_prose(20, 3)[:50]
    texts = [
        None,
        "",
        passage[:25],
        passage[25:],
        passage * 2,
        passage[:49] + "!",
        f"é{passage}é",
        "a" * 70_000,
    ]
    texts += [
        "a" * 50,
        long_text,
        long_text[5000:150_000] + passage,
        "\x00" * 60,
        "\x00" * 55,
    ]
    rows = [
        *enumerate(texts),
        (4, passage * 2),
        (6, f"é{passage}é"),
        (4, f"<{passage}>"),
        (None, passage),
    ]
    assert collect_dedup_results(spark, rows, 50) == brute_force(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input(spark, rows):
    assert collect_dedup_results(spark, rows, 50) == brute_force(rows, 50)
