"""Analytics for HTTP access logs on Apache Spark.

The top-level API covers reading a folder of gzipped logs and reporting each day's top hosts and
URLs. Additional reports, models, batch jobs and streaming jobs are in the subpackages.
"""

from logtally.jobs.daily_report import cached_requests, run_report
from logtally.operators.cleaning import clean_fields, clean_lines, timed_requests
from logtally.operators.parsing import parse_lines
from logtally.reports.leaders import top_hosts, top_urls
from logtally.sources.logs import read_logs

__all__ = [
    "cached_requests",
    "clean_fields",
    "clean_lines",
    "parse_lines",
    "read_logs",
    "run_report",
    "timed_requests",
    "top_hosts",
    "top_urls",
]
