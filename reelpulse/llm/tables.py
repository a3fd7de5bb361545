"""Corpus tables in a data directory, each stored as a `NAME.parquet` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.sources.tables import table_path

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, selecting only the columns used by the corpus jobs."""
    return spark.read.parquet(table_path(data_dir, name)).select(*COLUMNS[name])
