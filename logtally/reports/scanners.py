"""Detect URL scanners and group them by shared probes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.requests import is_not_found
from logtally.graph.components import connected_components
from logtally.operators.joins import lookup_join
from logtally.sources.scratch import materialize


def find_scanners(requests: DataFrame, min_probes: int = 3) -> DataFrame:
    """Find hosts with a 404 rate of at least 50% and at least ``min_probes`` probes.

    The ``probes`` column counts the distinct endpoints that returned 404 to the host.
    """
    host_stats = requests.groupBy("host").agg(
        F.count_distinct(F.when(is_not_found(), F.col("endpoint"))).alias("probes"),
        (F.count_if(is_not_found()) * 2 >= F.count("*")).alias("mostly_missing"),
    )
    scanners = host_stats.filter(
        F.col("mostly_missing") & (F.col("probes") >= min_probes)
    )
    return scanners.select("host", "probes")


def group_scanners(requests: DataFrame, max_hosts_per_probe: int = 10) -> DataFrame:
    """Return each scanner with the minimum host and the size of its connected component.

    Scanners are connected if they share a probe requested by at most ``max_hosts_per_probe``
    scanners. More common probes are ignored because they do not indicate coordination.
    """
    scanners = materialize(find_scanners(requests), "scanners")
    probes = (
        requests.filter(is_not_found())
        .join(scanners, "host", "left_semi")
        .select("host", "endpoint")
        .distinct()
    )
    # Linking a probe's hosts to one representative yields the same components as pairwise edges.
    rare_probes = (
        probes.groupBy("endpoint")
        .agg(F.count("*").alias("sharing"), F.min("host").alias("target"))
        .filter(F.col("sharing").between(2, max_hosts_per_probe))
    )
    edges = lookup_join(probes, rare_probes, ["endpoint"]).selectExpr(
        "host AS source", "target"
    )
    components = connected_components(edges).withColumnRenamed("node", "host")
    scanner_groups = scanners.join(components, "host", "left").select(
        "host", "probes", F.coalesce("component", "host").alias("group_host")
    )
    group_sizes = scanner_groups.groupBy("group_host").agg(
        F.count("*").alias("group_size")
    )
    return lookup_join(scanner_groups, group_sizes, ["group_host"])
