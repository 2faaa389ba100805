"""Read the Parquet tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.filesystem import join_path
from logtally.sources.scratch import load_table

LOG_LINES_SCHEMA = (
    "line_id bigint, file_name string, arrived_at timestamp_ntz, value string"
)
LOG_FIELDS_SCHEMA = (
    "host string, time string, method string, endpoint string, protocol string, "
    "status int, content_size bigint"
)
REQUESTS_SCHEMA = (
    "host string, method string, endpoint string, protocol string, "
    "status int, content_size bigint, date date"
)
HOST_LABELS_SCHEMA = "host string, is_robot boolean, reviewed_on date"
NETWORK_BLOCKS_SCHEMA = "cidr string, network string"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw log lines with their line ID, source file and arrival time."""
    return _read_table(spark, data_dir, "log_lines", LOG_LINES_SCHEMA)


def log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read requests that have been parsed into fields but not cleaned."""
    return _read_table(spark, data_dir, "log_fields", LOG_FIELDS_SCHEMA)


def request_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of cleaned, dated requests."""
    return _read_table(spark, data_dir, "request_archive", REQUESTS_SCHEMA)


def host_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``is_robot`` labels for hosts, with their review dates."""
    return _read_table(spark, data_dir, "host_labels", HOST_LABELS_SCHEMA)


def network_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping from IPv4 CIDR blocks to network names."""
    return _read_table(spark, data_dir, "network_blocks", NETWORK_BLOCKS_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return load_table(spark, _table_path(data_dir, name), schema)


def _table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")
