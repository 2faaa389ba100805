"""Path and file metadata helpers for any file system accessible to the Spark session."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append ``parts`` to a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute, percent-encoded URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    # Round-trip through a string to normalize file:///a to file:/a, matching Spark's format.
    _, qualified_path = resolve_hadoop_path(
        spark, file_system.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_file_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield file names in ``folder`` non-recursively, or nothing if it does not exist."""
    return (
        entry.getPath().getName()
        for entry in _list_entries(spark, folder)
        if entry.isFile()
    )


def list_folder_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield subdirectory names in ``folder`` non-recursively, or nothing if it does not exist."""
    return (
        entry.getPath().getName()
        for entry in _list_entries(spark, folder)
        if entry.isDirectory()
    )


def _list_entries(spark: SparkSession, folder: str) -> Iterator[JavaObject]:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        yield from file_system.listStatus(hadoop_path)
