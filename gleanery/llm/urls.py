"""Column expressions for parsing URLs, resolving relative links and extracting a page's aliases from its HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

from gleanery.llm.rows import bind_once

URL_PARTS = r"(?s)^(.*?)://([^/?#]*)([^?#]*)(\?[^#]*)?"
HAS_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"

# Comments and scripts are matched first, so that tags inside them are skipped.
HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
REFRESH_TARGET = r"""(?is)^\s*[0-9.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS, group)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to a ``/``, ``?`` or ``#``. Empty if null or absent."""
    return ascii_lower(_extract_url_part(url, 2))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 3)


def normalize_url(url: Column) -> Column:
    """Normalize a URL to the host, path and query that identify its page. Return null if there is no host."""
    path = when(extract_path(url) == "", "/").otherwise(extract_path(url))
    return concat(nullif(extract_host(url), lit("")), path, _extract_url_part(url, 4))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = split(substr(regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit(2)), "/")
    return when(
        path.contains("/."), aggregate(segments, lit(""), apply_segment)
    ).otherwise(path)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the ``base`` URL and drop the fragment. Return null if the result has no ``://``."""
    origin = concat(_extract_url_part(base, 1), lit("://"), _extract_url_part(base, 2))
    base_dir = regexp_extract(
        concat(lit("/"), substr(extract_path(base), lit(2))), "(?s)^.*/", 0
    )
    prefix = (
        when(link.rlike(HAS_SCHEME), "")
        .when(link.startswith("//"), concat(_extract_url_part(base, 1), lit(":")))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), concat(origin, extract_path(base)))
        .when(
            link.rlike(r"^(#|\z)"),
            concat(origin, extract_path(base), _extract_url_part(base, 4)),
        )
        .otherwise(concat(origin, base_dir))
    )

    def rebuild_url(url: Column) -> Column:
        parts = (
            _extract_url_part(url, 1),
            lit("://"),
            _extract_url_part(url, 2),
            bind_once(extract_path(url), _remove_dot_segments),
            _extract_url_part(url, 4),
        )
        return when(url.contains("://"), concat(*parts))

    return bind_once(concat(prefix, link), rebuild_url)


def _extract_attribute(tag: Column, name: str) -> Column:
    pattern = rf"""(?is)\s{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))"""
    return concat(*(regexp_extract(tag, pattern, group) for group in (1, 2, 3)))


def alias_links(html: Column) -> Column:
    """Extract the targets of a page's canonical links and meta refresh redirects, without resolving them."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh,
            regexp_extract(_extract_attribute(tag, "content"), REFRESH_TARGET, 1),
        )
        return replace(
            btrim(raw_target, lit(string.whitespace)), lit("&amp;"), lit("&")
        )

    tags = array_remove(regexp_extract_all(html, lit(HEAD_TAGS), 1), "")
    return F.filter(transform(tags, extract_target), lambda target: target != "")
