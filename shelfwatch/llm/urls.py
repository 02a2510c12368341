"""Column expressions for parsing URLs and extracting canonical link and meta refresh targets from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.llm.frames import ascii_lower, null_to_empty

_URL_PARTS = r"(?s)^(.*?)://([^/?#]*)([^?#]*)([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"

_COMMENT_OR_SCRIPT = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_CANONICAL_TAG = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_URL = r"""(?i)[;,]\s*url\s*=\s*["']?\s*([^"'\s>]*)"""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without a ``://``."""
    return ascii_lower(_extract_url_part(url, 2))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without a ``://``."""
    return _extract_url_part(url, 3)


def resource_key(url: Column | str) -> Column:
    """Normalise a URL by removing its scheme, fragment and tracking parameters. Null without a ``://``."""
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 4), _TRACKING_PARAM, ""), r"[?&]\z", ""
    )
    return F.when(F.contains(url, F.lit("://")), F.concat(url_host(url), path, query))


def extract_alias_targets(html_col: str) -> Column:
    """Extract the unresolved targets of the first canonical link and first meta refresh, ignoring comments and scripts."""
    markup = F.regexp_replace(html_col, _COMMENT_OR_SCRIPT, "")
    targets = (
        F.when(
            F.col(html_col).rlike(tag_pattern),
            F.regexp_extract(F.regexp_extract(markup, tag_pattern, 0), url_pattern, 1),
        )
        for tag_pattern, url_pattern in (
            (_CANONICAL_TAG, _HREF),
            (_REFRESH_TAG, _REFRESH_URL),
        )
    )
    non_empty_targets = F.filter(F.array(*targets), lambda target: target != "")
    return F.transform(
        non_empty_targets, lambda target: F.replace(target, F.lit("&amp;"), F.lit("&"))
    )


def resolve_url(base_col: str, reference_col: str) -> Column:
    """Resolve ``reference_col`` against ``base_col`` to an absolute URL (RFC 3986, section 5.2)."""
    target = F.col(reference_col)
    scheme = _extract_url_part(base_col, 1)
    origin = F.concat(scheme, F.lit("://"), _extract_url_part(base_col, 2))
    path, query_and_fragment = (
        F.regexp_extract(target, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.concat(
        F.regexp_extract(url_path(base_col), r"(?s)^(.*)/", 1), F.lit("/")
    )
    full_path = F.when(target.startswith("/"), path).otherwise(F.concat(base_dir, path))
    return (
        F.when(F.isnull(target) | target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("?"), F.concat(origin, url_path(base_col), target))
        .when(path == "", F.col(base_col))
        .otherwise(
            F.concat(origin, _remove_dot_segments(full_path), query_and_fragment)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/(\.\.?)\z", "/$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PARTS, group)
