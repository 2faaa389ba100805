"""Read a directory of gzipped access logs.

A *log* is a top-level file whose name ends in ``.gz`` and does not start with ``_`` or ``.``.
Other files and all subdirectories, such as previous reports, are ignored.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from logtally.functions.clock import seconds_to_timestamp
from logtally.sources.filesystem import escape_glob, exists, join_path, to_uri
from logtally.sources.streams import file_stream_reader

_LOG_FILE_GLOB = "[^_.]*.gz"
# Hadoop's default local file system fails to build the checksum path for names containing a colon.
_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_CHUNK_BITS = 6


class NoLogsError(FileNotFoundError):
    """Raised when no logs are found, so that a wrong path is not mistaken for zero traffic."""


def list_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """List the ``file_name`` and compressed ``size`` of each log without opening any files."""
    files = _scan_log_files(spark, spark.read.format("binaryFile"), log_dir)
    return files.select(_file_name_col(), F.col("length").alias("size"))


def read_logs(
    spark: SparkSession, log_dir: str, spread: int | None = None
) -> DataFrame:
    """Read every log line in ``log_dir`` as ``file_name`` and ``value``, including blank lines.

    Gzip is not splittable, so one task decompresses each file. Parsing is far more expensive, so
    if there are fewer files than cores, set ``spread`` to repartition into that many partitions.

    Raises:
        NoLogsError: The directory does not exist or contains no logs.
    """
    lines = _scan_log_files(spark, spark.read.format("text"), log_dir).select(
        _file_name_col(), "value"
    )
    if lines.isEmpty() and list_logs(spark, log_dir).isEmpty():
        raise NoLogsError(f"No *.gz log in {log_dir}")
    # Partitioning by position avoids round-robin's sort and the skew from hashing duplicate lines.
    # It is deterministic because a retried task reads the same lines in the same order.
    chunk_id = F.shiftright(F.monotonically_increasing_id(), _CHUNK_BITS)
    return lines.repartition(spread, chunk_id) if spread else lines


def read_listed_logs(
    spark: SparkSession, log_dir: str, file_names: Iterable[str]
) -> DataFrame:
    """Read one or more files returned by ``list_logs``, with the same schema as ``read_logs``."""
    paths = [escape_glob(join_path(log_dir, name)) for name in file_names]
    return (
        spark.read.options(**_LOCAL_FS_OPTIONS)
        .text(paths)
        .select(_file_name_col(), "value")
    )


def stream_logs(spark: SparkSession, log_dir: str, **options: str | int) -> DataFrame:
    """Stream lines from logs arriving in ``log_dir``, with the same schema as ``stream_log_lines``.

    ``arrived_at`` is the file modification time in UTC. ``line_id`` is null because no collector
    has assigned one. ``options``, such as ``maxBytesPerTrigger``, are passed to the file source.
    """
    lines = _scan_log_files(
        spark, file_stream_reader(spark, options).format("text"), log_dir
    )
    return lines.select(
        F.lit(None).cast("bigint").alias("line_id"),
        _file_name_col(),
        seconds_to_timestamp(F.unix_seconds("_metadata.file_modification_time")).alias(
            "arrived_at"
        ),
        "value",
    )


def _scan_log_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, log_dir: str
) -> DataFrame:
    if not exists(spark, log_dir):
        raise NoLogsError(f"No folder {log_dir}")
    # Recursive lookup disables partition discovery for subdirectories named like `a=b`.
    # The filter then prunes nested files before they are opened. Spark re-evaluates it for every
    # row, so it only compares the length of the parent path.
    files = reader.load(
        escape_glob(log_dir),
        pathGlobFilter=_LOG_FILE_GLOB,
        recursiveFileLookup=True,
        **_LOCAL_FS_OPTIONS,
    )
    parent_path_length = F.octet_length("_metadata.file_path") - F.octet_length(
        "_metadata.file_name"
    )
    return files.filter(
        parent_path_length == len(join_path(to_uri(spark, log_dir), "").encode())
    )


def _file_name_col() -> Column:
    # Spark percent-encodes the file name: a space becomes %20, but a plus sign stays literal.
    encoded_name = F.col("_metadata.file_name")
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    return (
        F.when(encoded_name.contains("%"), decoded_name)
        .otherwise(encoded_name)
        .alias("file_name")
    )
