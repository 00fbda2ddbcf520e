"""Column expressions for parsing article URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a source site: scheme, host and port, up to and including the next slash.
_SOURCE_PATTERN = r"(?i:https?)://[^\n]+?/"


def source(url: Column | str) -> Column:
    """Extract the first `scheme://host/` from the URL, preserving case; null if there is none."""
    return F.regexp_substr(url, F.lit(_SOURCE_PATTERN))


def host(site: Column | str) -> Column:
    """Extract the lowercased host from a `source`, dropping the scheme, port and trailing slash."""
    return F.regexp_extract(F.lower(site), r"(?s)\Ahttps?://(.*?)(?::[0-9]+)?/\z", 1)


def extension(host_name: Column | str) -> Column:
    """Extract a host's top-level domain, or '' if the host has no dot."""
    return F.regexp_extract(host_name, r"\.([^.]*+)\z", 1)


def section(url: Column | str) -> Column:
    """Extract the lowercased first path directory; null unless it has only letters and hyphens."""
    pattern = rf"(?s)\A(?>.*?{_SOURCE_PATTERN})" + r"([\p{L}-]++)/"
    return F.nullif(F.lower(F.regexp_extract(url, pattern, 1)), F.lit(""))
