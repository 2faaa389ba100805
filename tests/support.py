"""Helpers for building test input and comparing results. All hosts and requests are synthetic."""

import datetime
import gzip
import io
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally.operators.cleaning import timed_requests
from logtally.sources.tables import LOG_FIELDS_SCHEMA, REQUESTS_SCHEMA

TABLES = ("log_lines", "log_fields", "request_archive", "host_labels", "network_blocks")
# Maps DuckDB type names to Spark type names where they differ.
SQL_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
START = datetime.datetime(2024, 3, 4)


def timestamp_at(seconds):
    """Return the timestamp ``seconds`` after ``START`` (a Monday at 00:00)."""
    return START + datetime.timedelta(seconds=seconds)


def day(offset):
    return START.date() + datetime.timedelta(offset)


def format_log_time(seconds, offset="-0500"):
    return f"{timestamp_at(seconds):%d/%b/%Y:%H:%M:%S} {offset}"


def make_log_line(
    host="a.example", seconds=0, endpoint="/", status=200, size=10, time=None
):
    return f'{host} - - [{time or format_log_time(seconds)}] "GET {endpoint} HTTP/1.1" {status} {size}'


def make_fields_row(
    host="a.example", seconds=0, endpoint="/", status=200, size=10, method="GET"
):
    return (host, format_log_time(seconds), method, endpoint, "HTTP/1.1", status, size)


def make_request_row(
    host="a.example", days=0, endpoint="/", status=200, size=10, method="GET"
):
    return (
        host,
        method,
        endpoint,
        "HTTP/1.1",
        status,
        size,
        None if days is None else day(days),
    )


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, rows, schema):
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(struct_type)), struct_type
    )


def make_lines_df(spark, lines):
    return make_df(spark, list(enumerate(lines)), "line_id bigint, value string")


def make_timed_requests_df(spark, rows):
    return timed_requests(make_df(spark, rows, LOG_FIELDS_SCHEMA))


def make_requests_df(spark, rows):
    return make_df(spark, rows, REQUESTS_SCHEMA)


def write_log(path, lines):
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.name.endswith(".gz") else content)


def collect_tuples(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def to_multiset(rows):
    """Return a multiset of rows for order-insensitive comparison, rounding floats to ten significant digits."""
    rows = rows if isinstance(rows, list) else collect_tuples(rows)
    return Counter(
        tuple(f"{v:.10g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(actual_df, data_dir, sql):
    expected = connect_duckdb(data_dir).sql(sql)
    duckdb_types = (str(dtype).lower() for dtype in expected.types)
    assert actual_df.dtypes == list(
        zip(expected.columns, (SQL_TYPES.get(t, t) for t in duckdb_types))
    )
    actual_rows = to_multiset(actual_df)
    expected_rows = to_multiset(expected.fetchall())
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        unexpected or missing
    ), f"unexpected {unexpected[:5]}, absent {missing[:5]}"


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as text."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    # Strip the initial plans that AQE also prints for the query and each of its subqueries.
    return re.sub(
        r"(?m)^(.*)\+- == Initial Plan ==\n(?:\1 .*\n)*", "", output.getvalue()
    )


def with_read_counter(df, accumulator):
    """Return ``df`` with a pass-through filter that increments ``accumulator`` each time a row is read."""

    def count_read():
        accumulator.add(1)
        return True

    return df.where(F.udf(count_read, "boolean").asNondeterministic()())


@contextmanager
def simulate_crash_after(owner, method):
    """Patch ``method`` on ``owner`` to raise after it completes, and expect the block to fail with that error."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("staged crash")

    with mock.patch.object(owner, method, call_then_raise), pytest.raises(
        Exception, match="staged crash"
    ):
        yield
