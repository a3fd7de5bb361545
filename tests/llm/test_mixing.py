"""Tests for source mixing: target sizes, epochs and weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelpulse.llm.mixing import apply_mix, cyclic_weights, measure_documents, plan_mix
from reelpulse.session import session_settings
from tests.llm.corpus import make_documents, sorted_tuples, random_prose


def build_mix_plan(docs, quality=None, **options):
    doc_stats = measure_documents(docs, quality)
    return plan_mix(doc_stats, cyclic_weights(doc_stats, (1, 2, 3)), **options)


def test_redistributes_excess_and_allocates_full_epochs_before_sampling(
    spark, without_broadcasts
):
    # Weights in code point order: Z=1, a=2, é=3, null=1. Source "é" hits its cap first, then "a".
    counts = {"Z": 150, "a": 23, "é": 2, None: 35}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = make_documents(
        spark,
        [(n, random_prose(10, n), source) for n, source in enumerate(sources)],
        "source",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = build_mix_plan(docs).collect()
    for source, target in {"Z": 675, "a": 690, "é": 60, None: 675}.items():
        rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in rows} == {10 * counts[source]}
        assert [row.target for row in rows] == pytest.approx([target] * counts[source])
        assert abs(sum(row.taken for row in rows) - target) <= 5
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1
    assert sorted_tuples(build_mix_plan(docs.coalesce(1)).collect()) == sorted_tuples(
        plan
    )


def test_sampling_is_weighted_by_quality(spark):
    docs = make_documents(
        spark, [(n, f"word{n}", "web") for n in range(6000)], "source"
    )
    quality = F.get(
        F.array(F.lit(4.0), F.lit(1.0), F.lit(0.0), F.lit(None)), F.col("doc_id") % 4
    )
    sampled_rows = (
        build_mix_plan(docs, quality, share=0.05).where("copies = 1").collect()
    )
    counts = Counter(row.doc_id % 4 for row in sampled_rows)
    assert (
        counts.total() == counts[0] + counts[1] == 300
        and 2.8 < counts[0] / counts[1] < 5
    )


def test_plans_and_applies_mix_for_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " ", "empty"),
        (3, random_prose(50_000, 0), "long"),
        (None, "a b", None),
    ]
    rows += [(4, "one two\x0bthree", "same")] * 30
    docs = make_documents(spark, rows, "source")
    plan = build_mix_plan(docs)
    assert Counter((row.doc_id, row.size, row.copies) for row in plan.collect()) == {
        (1, 0, 0): 1,
        (2, 0, 0): 1,
        (3, 50_000, 1): 1,
        (None, 2, 3): 1,
        (4, 3, 3): 30,
    }
    mixed_rows = sorted_tuples(
        apply_mix(docs, plan).select("doc_id", "epoch").collect()
    )
    expected = {3: 1, None: 3, 4: 90}
    assert mixed_rows == sorted_tuples(
        (n, epoch + 1) for n in expected for epoch in range(expected[n])
    )


def test_source_without_weight_is_not_sampled(spark):
    doc_stats = measure_documents(
        make_documents(spark, [(1, "a b", "kept"), (2, "c d", "other")], "source")
    )
    weights = spark.createDataFrame(
        [("kept", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    assert dict(plan_mix(doc_stats, weights).select("doc_id", "taken").collect()) == {
        1: 4,
        2: 0,
    }


def test_handles_empty_input(spark):
    assert build_mix_plan(make_documents(spark, [], "source")).collect() == []
