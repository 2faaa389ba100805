"""Predicates on a request row with the columns ``method``, ``endpoint`` and ``status``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.urls import is_page


def is_page_view() -> Column:
    """Match GET requests for a page with status 200 (OK) or 304 (Not Modified)."""
    is_successful_get = (F.col("method") == "GET") & F.col("status").isin(200, 304)
    return is_successful_get & is_page(F.col("endpoint"))


def is_not_found() -> Column:
    """Match requests with status 404."""
    return F.col("status") == 404


def is_client_error() -> Column:
    """Match requests with a 4xx status."""
    return F.col("status").between(400, 499)


def is_server_error() -> Column:
    """Match requests with a 5xx status."""
    return F.col("status").between(500, 599)
