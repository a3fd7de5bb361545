"""Detect license notices anywhere in a text using MinHash LSH and exact verification.

A notice is a tiny part of its document, so whole-document similarity to a template is always low.
Short sliding windows are matched instead. LSH retrieves candidate templates and their estimated
start positions, and each candidate passage is then compared exactly with its template. The scan
uses only DataFrame operations and shuffles only verified matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.license_templates import TEMPLATES

# Shingles are word bigrams. A window has four shingles, and document windows advance by two words.
# So if a document contains four consecutive template words, or all of a three-word template, at
# least one document window has a Jaccard similarity of 0.5 or more with a template window.
_WINDOW, _STRIDE, _LEAST_SIMILARITY = 4, 2, 0.5
_SHINGLE_COLUMNS = tuple(f"shingle_{i}" for i in range(_WINDOW))
_ROWS_PER_BAND = 2
# How far insertions may shift either end of a match, as a fraction of the template length.
_SLACK = 0.25


def bands_needed(false_negative_rate: float) -> int:
    """Return the fewest LSH bands that meet `false_negative_rate` at the minimum similarity."""
    return math.ceil(
        math.log(false_negative_rate, 1 - _LEAST_SIMILARITY**_ROWS_PER_BAND)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
    false_negative_rate: float = 1e-4,
    block_chars: int = 100_000,
) -> DataFrame:
    """Return one row per `doc_id` and `license` matched from the (license, text) `templates`.

    `containment` is the fraction of the template's distinct bigrams found in the best passage, and
    `first_word` is the approximate start of that passage. Words are lowercased alphanumeric runs.
    When matches overlap, as with two versions of a license, the one with the highest containment is
    kept, including ties. Templates are broadcast in chunks of at most `block_chars` characters,
    with one scan per chunk.

    Null texts, empty texts and empty input produce no rows. Rows with the same ID, including a null
    ID, are grouped together. Templates with fewer than three words are ignored.
    """
    n_bands = bands_needed(false_negative_rate)
    template_tables = (
        _build_template_table(docs.sparkSession, chunk)
        for chunk in _chunk_templates(templates, block_chars)
    )
    candidates = reduce(
        DataFrame.union,
        (_find_template_matches(docs, table, n_bands) for table in template_tables),
    )
    best_match = F.max(
        F.struct("containment", "length", (-F.col("first_word")).alias("earliness"))
    )
    per_license = candidates.where(F.col("containment") >= min_containment).groupBy(
        "doc_id", "license"
    )
    per_license = per_license.agg(best_match.alias("best")).select(
        "doc_id", "license", "best.*"
    )
    matches = F.collect_list(F.struct("license", "containment", "length", "earliness"))
    matches = per_license.groupBy("doc_id").agg(matches.alias("claims"))
    top_matches = F.filter(
        "claims",
        lambda current: ~F.exists(
            "claims", lambda other: _is_better_match(other, current)
        ),
    )
    resolved = matches.select("doc_id", F.inline(top_matches))
    first_word = F.greatest(-F.col("earliness"), F.lit(0)).alias("first_word")
    return resolved.select("doc_id", "license", "containment", first_word)


def _is_better_match(other: Column, current: Column) -> Column:
    start_diff = other.earliness - current.earliness
    overlaps = (start_diff < other["length"]) & (-start_diff < current["length"])
    return overlaps & (other.containment > current.containment)


def _chunk_templates(
    templates: Sequence[tuple[str, str]], max_chars: int
) -> Iterator[list[tuple[str, str]]]:
    chunk, n_chars = [], 0
    for name, text in templates:
        if chunk and n_chars + len(text or "") > max_chars:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append((name, text))
        n_chars += len(text or "")
    yield chunk


def _words(text_column: str) -> Column:
    return F.regexp_extract_all(F.lower(text_column), F.lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words_column: str) -> Column:
    n_shingles = F.greatest(F.size(words_column) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words_column, 1, n_shingles),
        F.slice(words_column, 2, n_shingles),
        lambda a, b: F.xxhash64(a, b),
    )


def _build_template_table(
    spark: SparkSession, chunk: list[tuple[str, str]]
) -> DataFrame:
    names, texts = (
        F.lit([pair[i] for pair in chunk]).cast("array<string>") for i in (0, 1)
    )
    df = spark.range(0, 1, 1, 1).select(F.posexplode(texts).alias("template", "text"))
    df = df.withColumns({"license": F.get(names, "template"), "words": _words("text")})
    return df.where(F.size("words") >= 3).withColumns(
        {"length": F.size("words"), "shingles": _shingles("words")}
    )


def _explode_windows(df: DataFrame, stride: int) -> DataFrame:
    """Explode `shingles` into one row per sliding window, adding `start` and `_SHINGLE_COLUMNS`."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("shingles") - 2, F.lit(0)), F.lit(stride)
    )
    # Pad a partial window with its first shingle, which leaves its shingle set unchanged.
    shingle_columns = {
        name: F.coalesce(
            F.get("shingles", F.col("start") + i), F.get("shingles", "start")
        )
        for i, name in enumerate(_SHINGLE_COLUMNS)
    }
    return df.withColumn("start", F.explode(starts)).withColumns(shingle_columns)


def _assign_lsh_buckets(windows: DataFrame, n_bands: int) -> DataFrame:
    """Return one row per window and band, with its LSH `bucket`."""
    seeds = (F.col("band") * _ROWS_PER_BAND + row for row in range(_ROWS_PER_BAND))
    minhashes = (
        F.least(*(F.xxhash64(seed, name) for name in _SHINGLE_COLUMNS))
        for seed in seeds
    )
    per_band = windows.withColumn("band", F.explode(F.lit(list(range(n_bands)))))
    return per_band.withColumn("bucket", F.xxhash64(*minhashes))


def _find_template_matches(
    docs: DataFrame, templates: DataFrame, n_bands: int
) -> DataFrame:
    """Find candidate template matches with LSH and compute the exact containment of each."""
    lsh_index = _assign_lsh_buckets(_explode_windows(templates, 1), n_bands)
    lsh_index = lsh_index.select(
        "bucket", "template", "length", F.col("start").alias("offset")
    )
    tokenized = docs.select("doc_id", _words("text").alias("words"))
    windows = _explode_windows(
        tokenized.withColumn("shingles", _shingles("words")), _STRIDE
    )
    # Only hash windows whose second shingle is in a template; the recall guarantee needs no others.
    template_shingles = templates.select(
        F.explode("shingles").alias(_SHINGLE_COLUMNS[1])
    )
    windows = _assign_lsh_buckets(
        windows.join(F.broadcast(template_shingles), _SHINGLE_COLUMNS[1], "semi"),
        n_bands,
    )
    first_word = F.col("start") - F.col("offset")
    margin = F.ceil(F.col("length") * _SLACK) + _WINDOW
    begin = F.greatest(first_word - margin, F.lit(0))
    end = first_word + F.col("length") + margin
    passage = F.slice(
        "shingles", (begin + 1).cast("int"), (end - begin - 1).cast("int")
    )
    shingle_sets = templates.select(
        "template", "license", F.array_distinct("shingles").alias("wanted")
    )
    candidates = windows.join(F.broadcast(lsh_index), "bucket").join(
        F.broadcast(shingle_sets), "template"
    )
    containment = F.size(F.array_intersect("wanted", passage)) / F.size("wanted")
    match_columns = {"first_word": first_word, "containment": containment}
    return candidates.withColumns(match_columns).select(
        "doc_id", "license", "length", *match_columns
    )
