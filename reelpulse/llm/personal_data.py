"""Detect personal data (PII) by bootstrapping from known kinds (after Brin, 1998; Riloff, 1999).

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and used as
seeds. Their surrounding words become context patterns, patterns and identifiers are scored against
each other iteratively, and trusted patterns detect identifiers in formats that no rule covers.
Only DataFrame operations are used. Aggregates are materialized before joining, because Spark only
splits a skewed word or pattern key when both sides of the join are plain shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.columns import passthrough_columns, row_key
from reelpulse.scratch import materialize

DISCOVERED_KIND = "identifier"
# One regex per kind. Lookbehinds and possessive quantifiers keep matching linear on long runs.
_PII_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    DISCOVERED_KIND: r"(?<![\p{L}\w./-])(?=[A-Za-z_./-]*+[0-9])[A-Za-z0-9][\w./-]{4,}[A-Za-z0-9]",
}
KINDS = tuple(_PII_PATTERNS)
SEED_KINDS = KINDS[:-1]
_CONTEXT_CHARS = 48
_CONVERGENCE_TOLERANCE = 0.01
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for scoring and accepting context patterns.

    A pattern's confidence is the mean trust of the distinct identifiers it matches, smoothed by
    adding one untrusted identifier. A pattern is accepted if it reaches `min_confidence` and
    matches at least `min_support` trusted identifiers; it then propagates `decay` times its
    confidence. It must also contain a cue word: one that appears near an identifier in at least
    `min_cue_share` of its corpus occurrences, which excludes stop words such as "the".
    """

    iterations: int = 3
    min_confidence: float = 0.5
    min_support: int = 3
    decay: float = 0.9
    min_cue_share: float = 0.01


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `spans` (kind, start, end) and `redacted` text with `[KIND]` placeholders.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then in `KINDS`
    order. Each seed kind uses its leftmost non-overlapping matches and drops those that fail
    validation: IP octets up to 255, 14 to 19 card digits that pass Luhn, 10 to 15 phone digits.
    Seeds of different kinds may overlap. A discovered identifier is a token of at least six
    characters with at least three digits; every occurrence is tagged unless it overlaps a seed.

    Null or empty text has no spans and is returned unchanged. Duplicate rows and rows with a null
    id are preserved; duplicates do not add to a pattern's support. Empty input yields empty output.
    """
    mentions = materialize(_extract_mentions(docs))
    cues = materialize(_find_cue_words(docs, mentions, config))
    trusted = _propagate_trust(mentions, cues, config)
    discovered = mentions.where(~F.col("is_seed")).join(trusted, "value", "semi")
    detections = mentions.where("is_seed").unionByName(discovered)
    span_window = Window.partitionBy("row").orderBy("start", "kind")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    detections = detections.withColumn("covered", F.coalesce(max_prev_end, F.lit(0)))
    doc_spans = F.sort_array(
        F.collect_list(F.struct("start", "kind", "end", "covered"))
    )
    doc_spans = detections.groupBy("row").agg(doc_spans.alias("marks"))

    passthrough = F.struct(*passthrough_columns(keep, ("spans", "redacted"))).alias(
        "kept"
    )
    annotated = docs.select(passthrough, row_key().alias("row"), "text").join(
        doc_spans, "row", "left"
    )
    spans = F.transform(
        F.coalesce("marks", F.array()),
        lambda span: F.struct(
            _kind_name(span.kind).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    redacted = F.when(F.col("marks").isNull(), F.col("text")).otherwise(_redact_text())
    return annotated.select("kept.*", spans.alias("spans"), redacted.alias("redacted"))


def _kind_name(kind_idx: Column) -> Column:
    return F.get(F.lit(list(KINDS)), kind_idx)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract every seed and candidate with its offsets and two context words on each side."""
    match_exprs = (
        F.struct(
            F.lit(kind_idx).alias("kind"),
            F.regexp_extract_all("text", F.lit(regex), 0).alias("value"),
            F.split("text", regex).alias("before"),
        )
        for kind_idx, regex in enumerate(_PII_PATTERNS.values())
    )
    scanned = docs.where(F.col("text").rlike("[0-9@]"))
    scanned = scanned.select(row_key().alias("row"), "text").select(
        "row", F.inline(F.array(*match_exprs))
    )
    after = F.slice("before", 2, F.size("value")).alias("after")
    matches = scanned.select(
        "row", "kind", F.posexplode(F.arrays_zip("value", "before", after))
    )
    left_words = _words(F.right("col.before", F.lit(_CONTEXT_CHARS)))
    right_words = _words(F.left("col.after", F.lit(_CONTEXT_CHARS)))
    context_positions = (
        (left_words, -2),
        (left_words, -1),
        (right_words, 1),
        (right_words, 2),
    )
    matches = matches.where(F.col("col.value").isNotNull()).select(
        "row",
        "kind",
        "pos",
        "col.value",
        (F.length("col.before") + F.length("col.value")).alias("advance"),
        F.array(
            *(
                F.lower(F.try_element_at(words, F.lit(pos)))
                for words, pos in context_positions
            )
        ).alias("context"),
    )
    # Matches and the gaps between them cover the text, so a running sum of lengths gives offsets.
    end = F.sum("advance").over(Window.partitionBy("row", "kind").orderBy("pos"))
    mentions = (
        matches.distinct()
        .repartition("row")
        .withColumn("end", end)
        .where(_passes_validation())
    )
    mentions = mentions.withColumns(
        {
            "start": F.col("end") - F.length("value"),
            "is_seed": _kind_name(F.col("kind")) != DISCOVERED_KIND,
        }
    )
    doc_window = Window.partitionBy("row")
    prev_seed_end = F.max(F.when(F.col("is_seed"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(F.col("is_seed"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    filtered = mentions.withColumn("on_seed", overlaps_seed).where(
        F.col("is_seed") | ~F.col("on_seed")
    )
    return filtered.select("row", "kind", "start", "end", "value", "is_seed", "context")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)


def _passes_validation() -> Column:
    kind = _kind_name(F.col("kind"))
    digits = F.regexp_replace("value", "[^0-9]+", "")
    ipv4_regex = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"
    return (
        F.when(kind == "ip", F.col("value").rlike(ipv4_regex))
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .when(kind == DISCOVERED_KIND, F.length(digits) >= 3)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _find_cue_words(
    docs: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return words that often appear near an identifier, relative to their corpus frequency."""
    context_words = mentions.select(F.explode("context").alias("word")).groupBy("word")
    corpus_words = docs.select(F.explode(_words(F.col("text"))).alias("word"))
    corpus_words = corpus_words.groupBy(F.lower("word").alias("word")).agg(
        F.count("*").alias("anywhere")
    )
    word_counts = context_words.agg(F.count("*").alias("beside")).join(
        corpus_words, "word"
    )
    return word_counts.where(
        F.col("beside") >= config.min_cue_share * F.col("anywhere")
    ).select("word")


def _build_pattern_graph(mentions: DataFrame, cues: DataFrame) -> DataFrame:
    """Return the distinct (`pattern`, `value`) edges for patterns that contain a cue word."""
    far_left, left, right, far_right = (F.col("context")[i] for i in range(4))
    slot = F.lit("_")
    templates = (
        (left, slot),
        (far_left, left, slot),
        (left, slot, right),
        (slot, right, far_right),
    )
    patterns = F.explode(
        F.array(*(F.array(*template) for template in templates))
    ).alias("words")
    complete_patterns = mentions.select("value", patterns).where(
        ~F.exists("words", F.isnull)
    )
    pattern = F.array_join("words", " ").alias("pattern")
    pattern_words = complete_patterns.select(
        pattern, "value", F.explode("words").alias("word")
    )
    cue_patterns = pattern_words.where(F.col("word") != slot).join(cues, "word", "semi")
    return cue_patterns.select("pattern", "value").distinct()


def _propagate_trust(
    mentions: DataFrame, cues: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Propagate trust between values and patterns until convergence or the iteration limit."""
    graph = materialize(_build_pattern_graph(mentions, cues))
    seeds = mentions.where("is_seed").select("value", F.lit(1.0).alias("trust"))
    trusted = materialize(seeds.distinct())
    total_trust = trusted.count()
    for _ in range(config.iterations):
        by_pattern = graph.join(trusted, "value", "left").groupBy("pattern")
        accepted_patterns = by_pattern.agg(
            F.count("trust").alias("support"),
            (F.sum("trust") / (F.count("*") + 1)).alias("confidence"),
        ).where(
            (F.col("support") >= config.min_support)
            & (F.col("confidence") >= config.min_confidence)
        )
        propagated = graph.join(materialize(accepted_patterns), "pattern")
        propagated = propagated.select(
            "value", (F.col("confidence") * config.decay).alias("trust")
        )
        max_trust = (
            trusted.union(propagated)
            .groupBy("value")
            .agg(F.max("trust").alias("trust"))
        )
        trusted = materialize(max_trust)
        total_trust, prev_total_trust = (
            trusted.agg(F.sum("trust")).first()[0] or 0,
            total_trust,
        )
        if total_trust - prev_total_trust < _CONVERGENCE_TOLERANCE:
            break
    return trusted


def _redact_text() -> Column:
    """Replace each group of overlapping spans in `marks` with a single placeholder."""

    def redact(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(
                utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), chunk), "UTF-32")

        def render_segment(span: Column) -> Column:
            placeholder = F.format_string("[%S]", _kind_name(span.kind))
            return F.concat(slice_text(span.covered, span.start), placeholder)

        segments = F.transform(
            F.filter("marks", lambda span: span.start >= span.covered), render_segment
        )
        tail = slice_text(F.array_max("marks.end"), F.length("text"))
        return F.concat(F.array_join(segments, ""), tail)

    # UTF-32 is fixed-width, so a substring costs O(its length) rather than a scan from the start.
    # Passing the encoded text through a lambda makes Spark compute it only once.
    return F.transform(F.array(F.encode("text", "UTF-32")), redact)[0]
