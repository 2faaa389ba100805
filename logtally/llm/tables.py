"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.filesystem import join_path
from logtally.sources.scratch import load_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents, each with its language and source."""
    return load_table(spark, join_path(data_dir, "documents.parquet"), DOCUMENTS_SCHEMA)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from the training data."""
    return load_table(spark, join_path(data_dir, "benchmark.parquet"), BENCHMARK_SCHEMA)
