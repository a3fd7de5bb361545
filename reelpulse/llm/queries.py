"""Report queries that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.columns import in_fold
from reelpulse.llm.decontamination import decontaminate
from reelpulse.llm.language_id import fit_language_identifier
from reelpulse.llm.language_model import fit_ngram_model, score_texts
from reelpulse.llm.licenses import scan_licenses
from reelpulse.llm.mixing import cyclic_weights, measure_documents, plan_mix
from reelpulse.llm.personal_data import SEED_KINDS, find_personal_data
from reelpulse.llm.pivot_search import quantize_embedding, top_k_search
from reelpulse.llm.quality import document_statistics, fit_quality_model
from reelpulse.llm.substring_dedup import deduplicate_substrings
from reelpulse.llm.tables import read_corpus_table
from reelpulse.scratch import materialize

MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding, ranked by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding("embedding").alias("vector")
    )
    return top_k_search(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's n-gram log10 probability, training with one of 7 folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_ngram_model(docs.where(~in_fold(7, 2)))
    return score_texts(docs, model).select(
        "doc_id",
        in_fold(7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    docs = read_corpus_table(spark, data_dir, "documents")
    overlap = decontaminate(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training with one of 5 folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = fit_language_identifier(docs.where(~in_fold(5, 0))).identify(docs)
    held_out = in_fold(5, 0).alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what 50-byte substring deduplication removes and keeps in each document."""
    return deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the highest notice containment score."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hits = scan_licenses(docs).groupBy(F.col("doc_id").alias("citing"))
    hits = hits.agg(
        F.count("*").alias("n_licenses"),
        F.array_join(F.sort_array(F.collect_list("license")), ",").alias("licenses"),
        F.max("containment").alias("containment"),
    )
    report = docs.select("doc_id").join(
        hits, F.col("doc_id").eqNullSafe(F.col("citing")), "left"
    )
    return report.drop("citing").fillna(
        {"n_licenses": 0, "licenses": "", "containment": 0.0}
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words selected per document with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    doc_sizes = measure_documents(read_corpus_table(spark, data_dir, "documents"))
    plan = plan_mix(doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII as `kind:start:end`, with counts and a digest for `SEED_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels for training, with one of 5 folds held out."""
    return read_corpus_table(spark, data_dir, "labels").where(~in_fold(5, 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, with one of 5 folds held out."""
    statistics = materialize(
        document_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    model = fit_quality_model(statistics, training_labels(spark, data_dir))
    scored = statistics.select(
        "doc_id", in_fold(5, 0).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
