"""Column expressions for host names and IP addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.text import ascii_lower

IPV4_BITS = 32
UNRESOLVED = "(unresolved)"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"


def normalize_host(host: Column) -> Column:
    """Lowercase the host's ASCII letters and strip trailing dots."""
    return F.rtrim(ascii_lower(host), F.lit("."))


def extract_domain(host: Column) -> Column:
    """Return the last two labels of a normalized host; ``(unresolved)`` if empty or numeric."""
    is_numeric = host.rlike(r"^[0-9.]*+\z") | host.contains(":")
    return F.when(is_numeric, UNRESOLVED).otherwise(F.substring_index(host, ".", -2))


def is_ipv4_address(host: Column) -> Column:
    """Check for a dotted-decimal IPv4 address: four octets from 0 to 255, no leading zeros."""
    return host.rlike(rf"^{_IPV4_PATTERN}\z")


def is_ipv6_address(host: Column) -> Column:
    """Check for an IPv6 address: eight groups of 1-4 hex digits, or fewer with one ``::``."""
    groups = r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){0,7}+"
    group_count = F.regexp_count(host, F.lit("[^:]++"))
    is_compressed = host.rlike(rf"^(?:{groups})?::(?:{groups})?\z") & (group_count < 8)
    return is_compressed | host.rlike(rf"^{groups}\z") & (group_count == 8)


def is_cidr(block: Column) -> Column:
    """Check for CIDR notation: an IPv4 address, a slash and a prefix length from 0 to 32."""
    return block.rlike(rf"^{_IPV4_PATTERN}/(?:3[0-2]|[12]?\d)\z")


def ipv4_to_int(address: Column) -> Column:
    """Convert an address that satisfies ``is_ipv4_address`` to its 32-bit integer value."""
    octets = F.split(address, r"\.").try_cast("array<bigint>")
    return sum(F.shiftleft(F.get(octets, index), 24 - 8 * index) for index in range(4))


def ipv4_prefix(address_int: Column, prefix_length: Column) -> Column:
    """Return the leading ``prefix_length`` bits of an ``ipv4_to_int`` value."""
    return F.call_function("shiftright", address_int, IPV4_BITS - prefix_length)
