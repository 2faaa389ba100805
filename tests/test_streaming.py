"""Streaming tests that restart the query before each micro-batch, using synthetic logs."""

import calendar
import itertools
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from logtally.sources.logs import stream_logs
from logtally.streaming.ingest import LateRequests
from tests.support import (
    timestamp_at,
    to_multiset,
    day,
    make_log_line,
    write_log,
)

SECONDS_PER_DAY = 86400
INVALID_TIMESTAMP = "30/Feb/2024:00:00:00 -0500"


def test_arrival_time_is_file_mtime_regardless_of_file_age(spark, tmp_path):
    log_dir = tmp_path / "logs"
    job = LateRequests(spark, tmp_path / "job")
    for days in (90, 3):
        write_log(log_dir / f"{days}.gz", [make_log_line()])
        mtime = calendar.timegm(timestamp_at(days * SECONDS_PER_DAY).timetuple())
        os.utime(log_dir / f"{days}.gz", (mtime, mtime))
        job.start(stream_logs(spark, log_dir)).awaitTermination()
    assert to_multiset(job.result()) == to_multiset(
        [(day(3), "late", 1, 3), (day(90), "late", 1, 90)]
    )
