"""Predefined queries that run each operator with production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.decontamination import find_leaks
from logtally.llm.jaccard_join import find_similar_components
from logtally.llm.language_id import identify_languages, train_language_models
from logtally.llm.line_dedup import deduplicate_lines
from logtally.llm.mixing import annealing_schedule, plan_mix
from logtally.llm.packing import Vocabulary, write_packed
from logtally.llm.pii import find_personal_data, plant_examples, train_detector
from logtally.llm.pii.candidates import STRICT_KINDS
from logtally.llm.quality import apply_quality_rules
from logtally.llm.sharding import shard_documents
from logtally.llm.tables import read_benchmark, read_documents
from logtally.sources.scratch import new_scratch_path

NUM_SHARDS = 16


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and report where the retained copies are."""
    return deduplicate_lines(_read_texts(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and list the matches and their positions."""
    leaks = find_leaks(_read_texts(spark, data_dir), read_benchmark(spark, data_dir))
    return leaks.select("doc_id", "contaminated", "leaks")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, train_language_models(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_char"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict-format ones."""
    docs = _read_texts(spark, data_dir)
    detections = find_personal_data(docs, train_detector(plant_examples(docs)))
    strict_spans = F.filter("spans", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(count_strict_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        F.sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token rows, write them to shared storage and read them back."""
    path = new_scratch_path(spark, "packed")
    return write_packed(read_documents(spark, data_dir), Vocabulary.load(), path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document an annealed mix samples, ordered by first use."""
    plan = plan_mix(read_documents(spark, data_dir), annealing_schedule())
    sorted_plan = plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    return sorted_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, line and cleaning statistics, and whether it is kept."""
    return apply_quality_rules(_read_texts(spark, data_dir)).drop("text", "clean_text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    groups = find_similar_components(read_documents(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(words) - 4, 1)),
        lambda i: array_to_string(words[i + 1 : i + 5], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM common c JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 80 * (a.n + b.n - c.n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY ALL
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size.

    A null text is treated as empty, so its checksum is 0. ``grown_shard`` is null because, with
    this sharding strategy, adding a shard moves every boundary.
    """
    return shard_documents(_read_texts(spark, data_dir), NUM_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
