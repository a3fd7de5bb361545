"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the session, the previous stage's output, and the data directory, which contains
the quality labels and the benchmark. It returns the columns of `documents` and drops any others.
The last stage repeats documents for additional epochs and adds an `epoch` column. Every stage
accepts empty input.

Usage: spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.llm.decontamination import decontaminate
from reelpulse.llm.jaccard_join import similarity_classes
from reelpulse.llm.mixing import apply_mix, cyclic_weights, measure_documents, plan_mix
from reelpulse.llm.personal_data import find_personal_data
from reelpulse.llm.quality import document_statistics, fit_quality_model
from reelpulse.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, training_labels
from reelpulse.llm.tables import COLUMNS, read_corpus_table
from reelpulse.scratch import materialize
from reelpulse.session import build_session

DOCUMENT_COLUMNS = COLUMNS["documents"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Null text is scored as empty text."""
    model = fit_quality_model(document_statistics(docs), training_labels(spark, sf_dir))
    return (
        document_statistics(docs, DOCUMENT_COLUMNS)
        .where(model.score() >= MIN_QUALITY)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest `doc_id`.

    Documents with no words belong to no cluster and are kept. Rows with a null `doc_id` are also
    kept, because they have no join key.
    """
    representatives = similarity_classes(docs).where(
        F.col("doc_id") == F.col("component_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*DOCUMENT_COLUMNS)
    )
    projected = docs.select(*DOCUMENT_COLUMNS)
    deduplicated = (
        projected.join(representatives, "doc_id", "semi")
        .withColumn("number", row_number)
        .where("number = 1")
    )
    return deduplicated.drop("number").union(projected.where(F.col("doc_id").isNull()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since nearby text may leak the answer."""
    annotated = decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), keep=DOCUMENT_COLUMNS
    )
    return annotated.where(F.col("n_hit") == 0).select(*DOCUMENT_COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    n_chars = F.when(F.size("spans") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    annotated = find_personal_data(
        docs, keep=[name for name in DOCUMENT_COLUMNS if name != "text"]
    )
    return annotated.withColumns(
        {"text": F.col("redacted"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, at the same total size and up to three epochs."""
    doc_sizes = measure_documents(docs)
    plan = plan_mix(doc_sizes, cyclic_weights(doc_sizes, SOURCE_WEIGHTS))
    return apply_mix(docs.select(*DOCUMENT_COLUMNS), plan)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in `sf_dir`, materializing each stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training mix as a new Parquet table."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
