"""Extract URL components. Paths are not percent-decoded, and nothing is Unicode-normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.text import ascii_lower


def extract_url_path(endpoint: Column) -> Column:
    """Return the endpoint without its query string."""
    return F.substring_index(endpoint, "?", 1)


def extract_query_param(endpoint: Column, name: str) -> Column:
    """Return the first value of a query parameter, percent-decoded once with ``+`` as a space.

    If an escape is malformed or the bytes are not valid UTF-8, all escapes are left undecoded.
    """
    query = F.regexp_extract(endpoint, r"^[^?#]*+\?([^#]*+)", 1)
    value = F.translate(
        F.regexp_extract(query, rf"(?:^|&)\Q{name}\E=([^&]*+)", 1), "+", " "
    )
    escapes = F.regexp_extract_all(value, F.lit(r"(?:%\p{XDigit}{2})++"), 0)
    is_utf8 = F.forall(
        escapes,
        lambda seq: F.is_valid_utf8(F.unhex(F.replace(seq, F.lit("%"))).cast("string")),
    )
    is_decodable = ~value.rlike(r"%(?!\p{XDigit}{2})") & is_utf8
    return F.when(is_decodable, F.try_url_decode(value)).otherwise(value)


def normalize_path(endpoint: Column) -> Column:
    """Return the canonical path: ``/A/``, ``//a?x=1`` and ``/a/index.html`` all become ``/a``."""
    path = ascii_lower(F.substring_index(extract_url_path(endpoint), "#", 1))
    path = F.regexp_replace(path, "//+", "/")
    path = F.regexp_replace(path, r"/(?:index\.html)?\z", "")
    return F.when(path == "", "/").otherwise(path)


def extract_site_section(endpoint: Column) -> Column:
    """Return the segment between the path's first two slashes, or ``''`` if it has fewer."""
    return F.regexp_extract(extract_url_path(endpoint), "^[^/]*+/([^/]*+)/", 1)


def extract_file_extension(endpoint: Column) -> Column:
    """Return the path's lowercased extension of up to five letters or digits, or ``(none)``."""
    extension = F.regexp_extract(
        extract_url_path(endpoint), r"\.([A-Za-z0-9]{1,5})\z", 1
    )
    return F.when(extension == "", "(none)").otherwise(F.lower(extension))


def is_page(endpoint: Column) -> Column:
    """Check whether the endpoint is a page (path ends in ``/`` or ``.html``), not an asset."""
    path = extract_url_path(endpoint)
    return path.endswith("/") | path.endswith(".html")
