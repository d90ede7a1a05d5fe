"""Canonical URL keys and URL pattern matching.

Keys reverse the host labels, so all pages of a domain form a contiguous range in a sorted index:
``https://blog.Portal.example:8080/a/?z=1&b=2#top`` has the key ``example,portal,blog:8080)/a?b=2&z=1``.
"""

from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, when
from pyspark.sql.types import StringType

from capturelake.functions.expression import quote, sql_expression

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+://"
_HOST_AND_PORT = rf"\A(?:{_SCHEME})?+(?:[^/?#@]*+@)*+(?:www[0-9]*\.)?+([^/?#:]*+[^/?#]*?)(:[0-9]+)?(?![^/?#])"
_PATH_BETWEEN_SLASHES = rf"\A(?:{_SCHEME})?+[^/?#]*+/?+([^?#]*(?=/(?![^?#]))|[^?#]*)"
_QUERY = r"\A[^?#]*+\?([^#]+)"


@sql_expression
def url_key(url: str) -> str:
    """Return the canonical key for a URL, or null if it has no host.

    Canonicalization ignores case, scheme, user info, the default port, a leading ``www`` label, one trailing slash,
    the fragment and query parameter order.
    """

    def extract(pattern: str, group: int = 1) -> str:
        return f"regexp_extract(lower({url}), {quote(pattern)}, {group})"

    host = rf"array_join(reverse(split(nullif({extract(_HOST_AND_PORT)}, ''), '\\.')), ',')"
    default_port = f"if(startswith(lower({url}), 'https://'), ':443', ':80')"
    non_default_port = f"nullif({extract(_HOST_AND_PORT, 2)}, {default_port})"
    sorted_params = (
        f"array_join(sort_array(split(nullif({extract(_QUERY)}, ''), '&')), '&')"
    )
    # Most URLs have no port or query, so a cheap substring check avoids two regex evaluations.
    port = f"if(contains(replace({url}, '://'), ':'), coalesce({non_default_port}, ''), '')"
    query = f"if(contains({url}, '?'), coalesce('?' || {sorted_params}, ''), '')"
    return f"concat({host}, {port}, ')/', {extract(_PATH_BETWEEN_SLASHES)}, {query})"


@sql_expression
def site_of(urlkey: str) -> str:
    """Extract the host and port from a URL key."""
    return f"substring_index({urlkey}, ')', 1)"


@sql_expression
def enclosing_domains(site: str) -> str:
    """Return the site and its parent domains (``example`` and ``example,portal`` for ``example,portal:81``)."""
    depths = f"sequence(1, regexp_count({site}, '[,:]') + 1)"
    return f"transform({depths}, n -> left({site}, length(substring_index(replace({site}, ':', ','), ',', n))))"


@sql_expression
def without_scheme(url: str) -> str:
    """Strip a leading ``http://`` or ``https://`` from a URL for display."""
    start = f"CASE WHEN startswith({url}, 'https://') THEN 9 WHEN startswith({url}, 'http://') THEN 8 ELSE 1 END"
    return f"substr({url}, {start})"


@sql_expression
def names_a_url(pattern: str) -> str:
    """Check whether a URL pattern filters the index, i.e. is not null, empty or ``*``."""
    return f"coalesce({pattern}, '') NOT IN ('', '*')"


@sql_expression
def pattern_scope(pattern: str) -> str:
    """Return the match scope of a URL pattern.

    ``*.host`` is a ``domain`` match (including subdomains), ``host/docs/*`` a ``folder`` match (including its index
    page), ``host/doc*`` a ``prefix`` match, and anything else an ``exact`` match.
    """
    return f"""CASE WHEN startswith({pattern}, '*.') THEN 'domain'
                    WHEN endswith({pattern}, '/*') THEN 'folder'
                    WHEN endswith({pattern}, '*') THEN 'prefix'
                    ELSE 'exact' END"""


@sql_expression
def pattern_stem(pattern: str) -> str:
    """Return the prefix shared by all matching keys: the site for a domain pattern, otherwise the full key."""
    is_domain = f"startswith({pattern}, '*.')"
    key = url_key.sql(
        rf"if({is_domain}, substr({pattern}, 3), regexp_replace({pattern}, '\\*\\z', ''))"
    )
    return f"split({key}, '[)]', if({is_domain}, 2, 1))[0]"


@sql_expression
def in_scope(urlkey: str, scope: str, stem: str) -> str:
    """Check whether a key is in scope. A constant scope folds to predicates that can be pushed down to Parquet."""

    def stem_followed_by(delimiter: str) -> str:
        return f"startswith({urlkey}, {stem} || '{delimiter}')"

    return f"""CASE WHEN {scope} = 'exact' THEN {urlkey} = {stem}
                    WHEN {scope} = 'domain' THEN {" OR ".join(map(stem_followed_by, "),:"))}
                    WHEN {scope} = 'prefix' OR endswith({stem}, '/') THEN startswith({urlkey}, {stem})
                    ELSE {urlkey} = {stem} OR {stem_followed_by("/")} END"""


@sql_expression
def matches_pattern(urlkey: str, pattern: str) -> str:
    """Check whether a key matches a URL pattern."""
    return in_scope.sql(urlkey, pattern_scope.sql(pattern), pattern_stem.sql(pattern))


def _join_url(base: str | None, target: str | None) -> str | None:
    if base is None or target is None:
        return None
    try:
        return urljoin(base, target)
    except ValueError:
        return None


@arrow_udf(StringType())
def _join_urls(bases: pa.Array, targets: pa.Array) -> pa.Array:
    return pa.array(map(_join_url, bases.to_pylist(), targets.to_pylist()), pa.string())


def resolve_url(base: Column, target: Column) -> Column:
    """Return ``target`` as an absolute URL, resolved against ``base`` (RFC 3986) if relative, or null on failure."""
    scheme_pattern = rf"\A{_SCHEME}"
    absolute_base = when(base.rlike(scheme_pattern), base).otherwise(
        concat(lit("http://"), base)
    )
    return when(target.rlike(scheme_pattern), target).otherwise(
        _join_urls(absolute_base, target)
    )
