"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory set by ``spark.checkpoint.dir``. Returned DataFrames
read from it lazily, so the directory's owner is responsible for cleaning up old data.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logtally.sources.filesystem import escape_glob, join_path, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="logtally-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return join_path(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This gives Spark accurate size statistics, so joins broadcast the table only if it is small.
    """
    return save_table(rows, new_scratch_path(rows.sparkSession, label))


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return it; ``path`` must not exist yet."""
    rows.write.parquet(path)
    return load_table(rows.sparkSession, path, rows.schema)


def load_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the Parquet table at ``path`` without glob expansion."""
    return spark.read.schema(schema).parquet(escape_glob(path))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` and truncate the lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a unique path under ``parent`` and delete it recursively on exit."""
    path = join_path(parent, f"{label}-{uuid.uuid4().hex}")
    try:
        yield path
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)
