"""Map IPv4 hosts to their networks by longest-prefix match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.hosts import ipv4_to_int, ipv4_prefix, is_ipv4_address, is_cidr
from logtally.operators.ranking import count_daily_hits, roll_up_hits, top_rows
from logtally.sources.scratch import materialize

UNKNOWN_NETWORK = "(unknown)"


def get_top_networks(
    requests: DataFrame, network_blocks: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top networks per day, counting only hosts that are IPv4 addresses.

    Hosts are assigned by longest-prefix match, and unmatched hosts are labeled ``(unknown)``.
    Matching uses an equi-join with one lookup per distinct prefix length instead of a range join.

    Args:
        requests: Cleaned requests.
        network_blocks: ``cidr`` to ``network`` mapping. Rows with an invalid CIDR or a null
            network are ignored. Duplicate blocks resolve to the network name that sorts first.
        k: The number of distinct hit counts to keep per day.
    """
    prefixes = materialize(_build_prefix_table(network_blocks), "prefixes")
    prefix_lengths = prefixes.agg(F.collect_set("length")).first()[0]
    host_prefixes = (
        count_daily_hits(requests.filter(is_ipv4_address(F.col("host"))), "host")
        .withColumn("address", ipv4_to_int(F.col("host")))
        .withColumn("length", F.explode(F.lit(sorted(prefix_lengths) or [0])))
        .withColumn("prefix", ipv4_prefix(F.col("address"), F.col("length")))
    )
    matched_length = F.when(F.col("network").isNotNull(), F.col("length"))
    host_networks = (
        host_prefixes.join(prefixes, ["length", "prefix"], "left")
        .groupBy("date", "host", "hits")
        .agg(F.max_by("network", matched_length).alias("network"))
        .fillna({"network": UNKNOWN_NETWORK})
    )
    return top_rows(
        roll_up_hits(host_networks, ["date", "network"], "hosts"), ["date"], k
    )


def _build_prefix_table(network_blocks: DataFrame) -> DataFrame:
    """Build a lookup table with one ``network`` per ``length`` and ``prefix``."""
    cidr = F.col("cidr")
    address = ipv4_to_int(F.substring_index(cidr, "/", 1))
    return (
        network_blocks.filter(is_cidr(cidr) & F.col("network").isNotNull())
        .withColumn("length", F.substring_index(cidr, "/", -1).cast("int"))
        .withColumn("prefix", ipv4_prefix(address, F.col("length")))
        .groupBy("length", "prefix")
        .agg(F.min("network").alias("network"))
    )
