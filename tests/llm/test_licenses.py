"""Tests for detecting license notices embedded in synthetic text."""

import pytest

from reelpulse.llm.license_templates import TEMPLATES
from reelpulse.llm.licenses import bands_needed, scan_licenses
from tests.llm.corpus import make_documents, sorted_tuples, random_prose, words


def collect_license_matches(spark, rows, **options):
    matches_df = scan_licenses(make_documents(spark, rows), **options)
    return sorted_tuples(
        matches_df.select("doc_id", "license", "containment").collect()
    )


def test_band_count_is_minimal_for_target_false_negative_rate():
    assert 0.75 ** bands_needed(1e-4) <= 1e-4 < 0.75 ** (bands_needed(1e-4) - 1)


def test_detects_each_template_at_every_alignment_without_false_positives(spark):
    cases = [
        (
            name,
            f"{random_prose(n_before, n_before)}\n{text.upper()}\n{random_prose(n_after, n_after)}",
        )
        for name, text in TEMPLATES
        for n_before, n_after in ((0, 0), (1, 0), (2, 1), (23, 30))
    ]
    matches = collect_license_matches(
        spark, [(n, text) for n, (_, text) in enumerate(cases)]
    )
    assert matches == sorted_tuples((n, name, 1.0) for n, (name, _) in enumerate(cases))


def test_containment_is_exact_and_ignores_scattered_phrases(spark):
    template = [f"term{n}" for n in range(21)]
    texts = [
        template[:10] + ["inserted"] + template[10:],
        template[:17],
        template[:16],
        template[:11] + words(80, 0) + template[10:],
        template[::-1],
    ]
    templates = [
        ("Own", " ".join(template)),
        ("Short", "term1 term2"),
        ("None", None),
        ("Tie", " ".join(template)),
    ]
    matches = collect_license_matches(
        spark,
        list(enumerate(map(" ".join, texts))),
        templates=templates,
        block_chars=200,
    )
    assert matches == [
        (0, "Own", 0.95),
        (0, "Tie", 0.95),
        (1, "Own", 0.8),
        (1, "Tie", 0.8),
    ]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    multi_license_text = (
        f"{random_prose(60_000, 0)} {notice} All rights reserved. {notice}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "license"),
        (4, multi_license_text),
        (5, notice),
        (5, notice),
        (None, notice * 2000),
    ]
    assert collect_license_matches(spark, rows) == [
        (4, "LicenseRef-All-Rights-Reserved", 1.0),
        (4, "MIT", 1.0),
        (5, "MIT", 1.0),
        (None, "MIT", 1.0),
    ]


@pytest.mark.parametrize(
    "rows, templates", [([], TEMPLATES), ([(1, "All rights reserved")], [])]
)
def test_handles_empty_input(spark, rows, templates):
    assert collect_license_matches(spark, rows, templates=templates) == []
