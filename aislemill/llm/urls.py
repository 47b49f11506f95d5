"""Column expressions for parsing URLs. They never raise or return null, even on malformed input."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only ASCII letters."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_query(url: Column | str) -> Column:
    """Extract the query string, from the ``?`` after the path up to ``#``."""
    return _extract_url_part(url, 3)


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL to the SURT key that web archives index by: ``com,example)/path?a=1&b=2``.

    The scheme, credentials, ``www``, default port, fragment, case and parameter order are ignored.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\d*\.)?|:(80|443)$", "")
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    query = F.array_join(F.sort_array(F.split(F.lower(url_query(url)), "&")), "&")
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.lower(path)
    )
    return F.concat_ws("?", key, F.nullif(query, F.lit("")))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))
