"""Pipeline that turns raw documents into packed training rows. Part of ``logtally.llm``.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.decontamination import drop_contaminated
from logtally.llm.frames import materialize_stage
from logtally.llm.jaccard_join import drop_near_duplicates
from logtally.llm.mixing import annealing_schedule, mix_sources
from logtally.llm.packing import Vocabulary, pack_documents, storage_order_label
from logtally.llm.quality import filter_by_quality
from logtally.llm.tables import read_benchmark, read_documents


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and null, short, repetitive or mostly low-quality documents."""
    return filter_by_quality(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates. Texts without words are never duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its weight, in training order. Texts without words are dropped."""
    return mix_sources(docs, annealing_schedule())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all non-null texts, including duplicates, in storage order."""
    return pack_documents(docs, Vocabulary.load(), shard=storage_order_label())


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir), name)
    return docs
