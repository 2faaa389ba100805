"""Frequent itemset mining on page views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.requests import is_page_view
from logtally.functions.urls import extract_url_path
from logtally.operators.cleaning import get_dated_requests
from logtally.operators.itemsets import find_frequent_itemsets


def find_frequent_page_sets(
    requests: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Find pairs and triples of pages frequently viewed by the same host on the same day.

    A basket is the set of pages a host viewed on one date. An itemset is reported if it appears in
    at least two baskets and at least ``min_support`` of all baskets. ``page_3`` is null for pairs.
    """
    page_views = get_dated_requests(requests).filter(is_page_view())
    pages = page_views.withColumn("page", extract_url_path(F.col("endpoint")))
    itemsets = find_frequent_itemsets(pages, ["date", "host"], "page", min_support)
    return itemsets.withColumnsRenamed({f"item_{i}": f"page_{i}" for i in (1, 2, 3)})
