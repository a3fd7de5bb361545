"""Tests for PII detection: seed spans against reference regexes, and context-based discovery.

All addresses, numbers and identifiers in this file are synthetic.
"""

import random
import re

from reelpulse.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapConfig,
    find_personal_data,
)
from tests.llm.corpus import make_documents, sorted_tuples, random_prose


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(extract_digits(text)[::-1])
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_seed_spans_match_reference_regexes_on_fuzzed_text(spark):
    fragments = (
        "a@b.example _ @ . . - + +1 ( ) 0 25 256 007 10.0.0.1 é 😀 x 555-0100".split()
    )
    fragments += [
        " ",
        " ",
        "\n",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (202) 555-0100",
    ]
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(fragments, k=25))) for n in range(600)]
    actual = find_personal_data(make_documents(spark, rows)).collect()
    actual = {
        row.doc_id: [tuple(span) for span in row.spans if span.kind != DISCOVERED_KIND]
        for row in actual
    }
    assert actual == {n: find_seed_spans(text) for n, text in rows}


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, without_broadcasts
):
    snippets = [f"reach member u{n}@mail.example today" for n in range(12)]
    snippets += [f"reach member KD-7{n:04} today" for n in range(6)]
    snippets += [f"badge KD-7{n:04} scanned" for n in range(6)]
    snippets += [
        "badge ZZ90909 scanned",
        "ZZ90909",
        "the part AB-12345 broke",
        "reach member services today",
    ]
    snippets += [f"the x{n}@mail.example" for n in range(6)] + [
        "the 2024-01-02",
        "the " * 3000,
    ]
    docs = make_documents(
        spark,
        [
            (n, f"{random_prose(9, n)} {snippet} {random_prose(9, -n)}")
            for n, snippet in enumerate(snippets)
        ],
    )

    def discover_identifiers(**options):
        rows = find_personal_data(docs, BootstrapConfig(**options), ["text"]).collect()
        return sorted(
            row.text[start:end]
            for row in rows
            for kind, start, end in row.spans
            if kind == DISCOVERED_KIND
        )

    first_iteration_ids = sorted([f"KD-7{n:04}" for n in range(6)] * 2)
    assert discover_identifiers(iterations=1) == first_iteration_ids
    assert discover_identifiers() == [*first_iteration_ids, "ZZ90909", "ZZ90909"]


def test_redacts_edge_case_rows(spark):
    mixed_text = "\ufeff😀 a@b.example\ufeff, +1 10.20.30.40 5 é"
    long_runs = f"{'7' * 200_000} {'a' * 200_000} @ {'1-' * 100_000}"
    rows = [
        (1, None),
        (2, ""),
        (3, mixed_text),
        (3, mixed_text),
        (3, "other"),
        (None, "10.0.0.1"),
        (4, long_runs),
    ]
    result_df = find_personal_data(
        make_documents(spark, [*rows, (5, "é a@b.example" * 20_000)])
    )
    assert sorted_tuples(
        result_df.select("doc_id", "redacted").collect()
    ) == sorted_tuples(
        [
            (1, None),
            (2, ""),
            *[(3, "\ufeff😀 [EMAIL]\ufeff, [PHONE] é")] * 2,
            (3, "other"),
            (None, "[IP]"),
            (4, long_runs),
            (5, "é [EMAIL]" * 20_000),
        ]
    )


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
