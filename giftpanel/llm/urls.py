"""Column expressions for parsing URLs and extracting canonical links and redirects from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftpanel.llm.frames import bind

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_INERT_TAGS = (
    "script|style|title|noscript|textarea|template|iframe|xmp|noembed|noframes"
)
_NON_MARKUP_PATTERN = (
    rf"(?is)<!--.*?(?:-->|\z)|<({_INERT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\z)"
)
_TAG_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# Group 2 captures the relevant tags. Other tags are consumed too, so their attribute values are not parsed as tags.
_TAG_PATTERN = rf"{_NON_MARKUP_PATTERN}|(<(?:meta|link|body|/head)(?=[\s/>]){_TAG_ATTRIBUTES_PATTERN})|<[a-z]{_TAG_ATTRIBUTES_PATTERN}"
_REFRESH_TARGET_PATTERN = r"""(?is)^[\d.\s]*+[;,]\s*+(?:url\s*=\s*)?+["']?([^"']*)"""
_ATTRIBUTE_PATTERN = r"""(?is)\s{}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""


def url_host(url: Column) -> Column:
    """Extract the host (from the first ``://`` up to ``/``, ``?`` or ``#``), ASCII-lowercased; empty if missing."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if missing."""
    return _extract_url_part(url, 2)


def canonicalise_url(url: Column) -> Column:
    """Normalise a URL so that conventionally equivalent URLs compare equal; null if it has no host.

    Strips the scheme, user info, default port, ``www.`` or ``m.`` prefix, index file or trailing slash,
    tracking parameters and fragment.
    """
    host = F.regexp_replace(
        url_host(url),
        r"^(?:[^@]*@)?(?:(?:www|m)\.(?=[^.]+\.))?|\.?(?::(?:80|443))?\z",
        "",
    )
    path = F.regexp_replace(url_path(url), r"/(?:index\.(?:html?|php))?\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(parameters, "&"), F.lit(""))
    return F.when(
        _extract_url_part(url, 1) != "", F.concat_ws("?", F.concat(host, path), query)
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract the first canonical link before the body and the first meta refresh target anywhere, as absolute URLs."""

    def extract_redirect(tag: Column) -> Column:
        return F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )

    def extract_targets(tags: Column) -> Column:
        is_head_end = F.transform(tags, lambda tag: tag.rlike("(?i)^<(?:body|/head)"))
        head_tags = F.slice(
            tags,
            1,
            F.array_position(F.array_append(is_head_end, True), True).cast("int") - 1,
        )
        canonical = _extract_attribute(
            F.get(_filter_tags(head_tags, "link", "rel", "canonical"), 0), "href"
        )
        redirects = F.array_remove(
            F.transform(
                _filter_tags(tags, "meta", "http-equiv", "refresh"), extract_redirect
            ),
            "",
        )
        return F.filter(
            F.array(canonical, F.get(redirects, 0)), lambda link: link != ""
        )

    tags = F.array_remove(
        F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_TAG_PATTERN), 2), ""
    )
    return F.array_compact(
        F.transform(bind(tags, extract_targets), lambda link: resolve_url(url, link))
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` to an absolute URL; null if it is not HTTP(S), or is relative to a ``base`` with no host."""
    origin = F.nullif(F.regexp_extract(base, r"^[^/?#]*://[^/?#]+", 0), F.lit(""))
    base_dir = F.regexp_extract(url_path(base), r"(?s)^(.*)/", 1)
    absolute_url = (
        F.when(link.rlike("(?i)^https?://"), link)
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("//"), F.concat(F.substring_index(origin, "//", 1), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, url_path(base), link))
        .when(link.startswith("#"), base)
        .otherwise(F.concat(origin, base_dir, F.lit("/"), link))
    )
    return bind(absolute_url, _remove_dot_segments)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_extract(acc, r"(?s)^(.*)/", 1)
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    origin, suffix = (
        F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)[^?#]*(.*)", group)
        for group in (1, 2)
    )
    path = F.aggregate(
        F.split(F.substr(url_path(url), F.lit(2)), "/"), F.lit(""), apply_segment
    )
    trailing_slash = F.when(url_path(url).rlike(r"/\.\.?\z"), "/").otherwise("")
    return F.when(
        url_path(url).contains("/."), F.concat(origin, path, trailing_slash, suffix)
    ).otherwise(url)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _filter_tags(tags: Column, name: str, attribute: str, token: str) -> Column:
    matching_tags = F.filter(tags, lambda tag: tag.rlike(rf"(?i)^<{name}\s"))
    return F.filter(
        matching_tags,
        lambda tag: _extract_attribute(tag, attribute).rlike(
            rf"(?i)(^|\s){token}(\s|$)"
        ),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    unquoted = F.regexp_replace(
        F.regexp_extract(tag, _ATTRIBUTE_PATTERN.format(name), 1),
        r"""^["']|["']\z""",
        "",
    )
    return F.replace(
        F.btrim(unquoted, F.lit(string.whitespace)), F.lit("&amp;"), F.lit("&")
    )
