"""Extract URL components. Values are not trimmed, decoded or case-folded."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_domain(url_col: str = "url") -> Column:
    return F.col(url_col).contains("/")


def url_domain(url_col: str = "url") -> Column:
    """Return the domain as the reports define it: the second-to-last ``/`` segment, or null if there is no slash.

    This is the host for the usual ``scheme://host/page``, and a path segment for deeper URLs.
    """
    return F.when(
        has_domain(url_col),
        F.substring_index(F.substring_index(url_col, "/", -2), "/", 1),
    ).alias("domain")


def url_host(url_col: str = "url") -> Column:
    """Return the host: the third ``/`` segment, or null if there are fewer than three."""
    return F.get(F.split(url_col, "/", 4), 2).alias("host")


def host_only(url_col: str = "url") -> Column:
    """Reduce the URL to ``host/`` so that its domain is its host. A URL without a host becomes empty (no domain)."""
    return F.coalesce(F.concat(url_host(url_col), F.lit("/")), F.lit(""))
