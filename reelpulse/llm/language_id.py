"""Language identification with one interpolated Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy (bits per character).
The thresholds for rejecting a prediction are calibrated on held-out texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm import arrays
from reelpulse.llm.columns import hash_bucket
from reelpulse.llm.texts import TextBatch, annotate, slice_batches
from reelpulse.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

# An n-gram packs up to four UTF-16 code units into a long, with the last unit most significant.
_ORDER, _UNIT_BITS = 4, 16
_SPACE = ord(" ")
# Upper bounds of the length bands. Short texts vary more, so each band gets its own threshold.
_LENGTH_BANDS = (32, 128, 512, 2048)
_CALIBRATE_EVERY, _LEAST_TEXTS_TO_SPARE = 10, 50
_SCHEMA = "lang_pred string, score double, cross_entropy double, length_band long, rejected boolean"


def _normalize_code_unit(unit: int) -> int:
    """Lowercase letters, preserve surrogates, and map everything else to a space."""
    if 0xD800 <= unit < 0xE000:
        return unit
    return ord(chr(unit).lower()[0]) if chr(unit).isalpha() else _SPACE


_NORMALIZATION_TABLE = np.array(
    [_normalize_code_unit(unit) for unit in range(1 << _UNIT_BITS)], "<u2"
)


def extract_char_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character and per-text offsets, collapsing space runs."""
    texts, padding = TextBatch.of(column), _ORDER - 1
    strings = (
        texts.data[start:end].decode(errors="replace")
        for start, end in pairwise(texts.offsets)
    )
    encoded = [f"{' ' * padding}{text} ".encode("utf-16-le") for text in strings]
    units = _NORMALIZATION_TABLE.take(np.frombuffer(b"".join(encoded), "<u2"))
    offsets = arrays.lengths_to_offsets([len(text) // 2 for text in encoded])
    is_ngram_end = units != _SPACE
    is_ngram_end[1:] |= units[:-1] != _SPACE
    keep_mask = is_ngram_end.copy()
    keep_mask[arrays.concat_ranges(offsets[:-1], np.full(len(encoded), padding))] = True
    units = units[keep_mask]
    ngrams = np.ndarray(
        (len(units) - padding,), "<u8", np.append(units, units[:1]), strides=(2,)
    )
    return ngrams[is_ngram_end[keep_mask][padding:]], arrays.lengths_to_offsets(
        arrays.list_sums(is_ngram_end, offsets)
    )


def _entry_keys(
    ngrams: np.ndarray, length: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed lookup keys for n-grams of the given length and for their contexts."""
    length = np.asarray(length, np.uint64)
    contexts = ngrams & ((1 << _UNIT_BITS * (length - 1)) - 1)
    return arrays.mix64(ngrams) + length, arrays.mix64(contexts) + length


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights, indexed by sorted hashes."""

    gram_keys: np.ndarray
    shares: np.ndarray
    context_keys: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def of(cls, entries: pd.DataFrame) -> CharacterModel:
        """Build a model from one language's `length`, `gram` and `share` columns."""
        ngrams = entries["gram"].to_numpy().view(np.uint64)
        keys, contexts = _entry_keys(ngrams, entries["length"].to_numpy())
        order = np.argsort(keys)
        probabilities = entries["share"].to_numpy()[order]
        contexts, context_idx = np.unique(contexts[order], return_inverse=True)
        return cls(
            keys[order],
            probabilities,
            contexts,
            1.0 - np.bincount(context_idx, probabilities),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / len(_NORMALIZATION_TABLE))
        for length in range(1, _ORDER + 1):
            keys, contexts = _entry_keys(
                ngrams >> _UNIT_BITS * (_ORDER - length), length
            )
            probability *= arrays.look_up(
                self.context_keys, self.leftovers, contexts, 1
            )
            probability += arrays.look_up(self.gram_keys, self.shares, keys)
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, with a cross-entropy threshold for each length band."""

    languages: tuple[str, ...]
    models: tuple[CharacterModel, ...]
    limits: np.ndarray

    def identify(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Predict the most likely language of each row's full text as `lang_pred`.

        `score` is that language's probability among the trained languages, `cross_entropy` is in
        bits per character, and `rejected` is true if it exceeds the threshold for `length_band`.
        Ties are broken by language name. Null texts, texts without letters, and all texts if no
        language was trained are labelled `und` and rejected, with score 0 and null cross-entropy.
        Duplicate rows and rows with a null ID are preserved. Empty input produces empty output.
        """
        return annotate(docs, self._judge, _SCHEMA, keep, slice_bytes=2 << 20)

    def _judge(self, batch: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        ngrams, offsets = extract_char_ngrams(batch["text"])
        codes, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
        bits = np.zeros((max(len(self.models), 1), len(batch)))
        for lang_idx, model in enumerate(self.models):
            bits[lang_idx] = arrays.list_sums(
                model.bits(unique_ngrams).take(codes), offsets
            )
        has_letter = pc.match_substring_regex(batch["text"], r"\pL").fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.models)
        best_idx = np.where(is_scorable, bits.argmin(axis=0), len(self.models))
        min_bits = bits.min(axis=0)
        entropy = min_bits / np.maximum(np.diff(offsets), 1)
        band = np.searchsorted(_LENGTH_BANDS, np.diff(offsets))
        rejected = ~is_scorable
        rejected[is_scorable] = (
            entropy[is_scorable] > self.limits[best_idx[is_scorable], band[is_scorable]]
        )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            is_scorable / np.exp2(min_bits - bits).sum(axis=0),
            pa.array(entropy, mask=~is_scorable),
            band,
            rejected,
        ]


def fit_language_identifier(
    docs: DataFrame, false_rejection_rate: float = 0.01, max_ngrams: int = 2_000_000
) -> LanguageIdentifier:
    """Train a language identifier on the full `text` of all rows labelled with a `lang`.

    For each language with at least 50 distinct texts, 10% are held out to calibrate thresholds
    that reject at most `false_rejection_rate` of its texts. The rest are used for training.
    `max_ngrams` bounds the model size sent to tasks: above it, each language's rarest n-grams are
    pruned and their probability mass backs off to lower orders.

    Rows with a null text or language are ignored, and duplicate rows are counted each time. If no
    usable rows remain, the identifier has no languages.
    """
    labelled = docs.select("lang", "text").dropna()
    text_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(lang for lang, _ in text_counts))
    has_enough_texts = F.col("lang").isin(
        [lang for lang, n in text_counts if n >= _LEAST_TEXTS_TO_SPARE]
    )
    is_holdout = has_enough_texts & (hash_bucket(_CALIBRATE_EVERY, "text") == 0)

    counts = labelled.where(~is_holdout).mapInArrow(
        _count_ngrams, "lang string, gram long, count long"
    )
    entries = _kneser_ney(counts, max_ngrams // max(len(languages), 1))
    models = tuple(
        CharacterModel.of(entries[entries["lang"] == lang]) for lang in languages
    )
    thresholds = np.full((len(languages), len(_LENGTH_BANDS) + 1), np.inf)
    identifier = LanguageIdentifier(languages, models, thresholds)

    correct_preds = identifier.identify(labelled.where(is_holdout), ["lang"]).where(
        "lang = lang_pred"
    )
    entropy_bin = (F.ceil(F.col("cross_entropy") * 64) / 64).alias("bits")
    histogram = (
        correct_preds.groupBy("lang", "length_band", entropy_bin)
        .count()
        .toArrow()
        .to_pandas()
    )
    thresholds = thresholds.copy()
    for lang, rows in histogram.groupby("lang"):
        for band in range(thresholds.shape[1]):
            band_histogram = rows[rows["length_band"] == band]
            thresholds[languages.index(lang), band] = _limit(
                band_histogram, false_rejection_rate
            )
    return replace(identifier, limits=thresholds)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 4 << 20):
        for lang in batch["lang"].unique():
            ngrams, _ = extract_char_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )


def _kneser_ney(counts: DataFrame, max_per_lang: int) -> pd.DataFrame:
    """Compute discounted probabilities (`share`) for up to `max_per_lang` n-grams per language.

    Lower orders use continuation counts (distinct preceding characters) instead of raw counts.
    """
    highest_order = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    counts_by_order = [materialize(highest_order.withColumn("length", F.lit(_ORDER)))]
    for length in reversed(range(1, _ORDER)):
        by_suffix = counts_by_order[-1].groupBy(
            "lang", F.shiftrightunsigned("gram", _UNIT_BITS).alias("gram")
        )
        counts_by_order.append(by_suffix.count().withColumn("length", F.lit(length)))
    ngrams = reduce(DataFrame.union, counts_by_order)
    # A context has at most one row per character, so the window partitions are bounded in size.
    context = F.expr(f"gram & (shiftleft(1L, {_UNIT_BITS} * (length - 1)) - 1)")
    total = F.sum("count").over(Window.partitionBy("lang", "length", context))
    ngrams = materialize(
        ngrams.withColumns({"total": total, "step": F.floor(4 * F.log2("count"))})
    )

    # Derive pruning cutoffs and Ney's discounts from a count histogram with four bins per doubling.
    histogram = ngrams.groupBy("lang", "length", "step").count().toArrow().to_pandas()
    above_cutoff = F.lit(True)
    for lang, rows in histogram.sort_values("step", ascending=False).groupby("lang"):
        pruned_bins = rows["step"][rows["count"].cumsum() > max_per_lang]
        if len(pruned_bins):
            above_cutoff &= (F.col("lang") != lang) | (
                F.col("step") > int(pruned_bins.max())
            )
    entries = ngrams.where(above_cutoff).toArrow().to_pandas()

    def count_of_counts(frequency: int) -> np.ndarray:
        rows = histogram[histogram["step"] == 4 * math.log2(frequency)][
            ["lang", "length", "count"]
        ]
        return (
            entries[["lang", "length"]]
            .merge(rows, how="left")["count"]
            .fillna(0)
            .to_numpy()
            + 1
        )

    discount = count_of_counts(1) / (count_of_counts(1) + 2 * count_of_counts(2))
    return entries.assign(share=(entries["count"] - discount) / entries["total"])


def _limit(histogram: pd.DataFrame, false_rejection_rate: float) -> float:
    """Return a cross-entropy threshold that rejects at most `false_rejection_rate` of true matches.

    Use the empirical quantile if there are enough samples, falling back to Cantelli's bound and
    then to infinity.
    """
    histogram = histogram.sort_values("bits")
    bits = histogram["bits"].to_numpy()
    counts = histogram["count"].to_numpy()
    rank = math.ceil((counts.sum() + 1) * (1 - false_rejection_rate))
    if rank <= counts.sum():
        return bits[np.searchsorted(counts.cumsum(), rank)]
    if len(bits) < 3:
        return math.inf
    return np.average(bits, weights=counts) + math.sqrt(
        np.cov(bits, fweights=counts) * (1 / false_rejection_rate - 1)
    )
