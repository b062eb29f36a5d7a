"""Column expressions for parsing HTML and URLs in linear time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

# Scripts, styles, site boilerplate, comments, tags and character references.
_NOT_CONTENT = (
    r"(?is)<(script|style|nav|footer|aside)\b.*?(?:</\1\s*+>|\z)"
    r"|<!--.*?(?:-->|\z)|<[a-z/!?][^<>]*+>|&#?\w{1,10};"
)
_DECLARATIONS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?"""
    r"""\scontent\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
)
_HOST = r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?+([^/?#:\s]*)"
# Many country-code suffixes register domains under a second-level label such as "co" or "ac".
_DOMAIN = r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"


def visible_text(html: Column) -> Column:
    return trim(regexp_replace(regexp_replace(html, _NOT_CONTENT, " "), r"\s{2,}", " "))


def declared_language(html: Column) -> Column:
    """Extract the primary language code from the ``html`` element, falling back to a ``meta`` tag.

    Returns null if neither declares a language.
    """
    codes = (
        nullif(regexp_extract(html, pattern, 1), lit("")) for pattern in _DECLARATIONS
    )
    return lower(coalesce(*codes))


def host(url: Column) -> Column:
    """Return the URL's lowercased host, or an empty string if it has none."""
    return lower(regexp_extract(coalesce(url, lit("")), _HOST, 1))


def domain(host_name: Column) -> Column:
    """Return the registered domain of a host, or the host itself if it has only one label."""
    return coalesce(nullif(regexp_extract(host_name, _DOMAIN, 1), lit("")), host_name)
